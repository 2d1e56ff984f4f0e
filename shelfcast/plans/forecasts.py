"""Jobs over stored forecasts: loading, scoring, comparison and submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.exprs import clip_zero
from shelfcast.operators import blending, evaluate, hierarchy, ingest, submission
from shelfcast.operators.reshape import dedupe_wide_by_series, pack_days
from shelfcast.plans import common
from shelfcast.sources import results, store, tables

# Stored forecasts with repeated rows once (DuckDB).
FORECASTS_SQL = "SELECT DISTINCT * FROM forecast_rows"
_METRICS = """count(CASE WHEN actual_sales IS NOT NULL AND predicted_sales IS NOT NULL THEN 1 END) AS n,
  sqrt(avg(CASE WHEN actual_sales IS NOT NULL AND predicted_sales IS NOT NULL
           THEN (actual_sales - predicted_sales) * (actual_sales - predicted_sales) END)) AS rmse,
  avg(CASE WHEN actual_sales IS NOT NULL AND predicted_sales IS NOT NULL
           THEN abs(actual_sales - predicted_sales) END) AS mae,
  100 * avg(CASE WHEN actual_sales IS NOT NULL AND predicted_sales IS NOT NULL AND actual_sales <> 0
           THEN abs(actual_sales - predicted_sales) / abs(actual_sales) END) AS mape"""

LOAD_FORECASTS_SQL = f"""
SELECT model, date, item_id, store_id, actual_sales,
       CASE WHEN predicted_sales IS NULL OR isnan(predicted_sales) THEN NULL ELSE greatest(0.0, predicted_sales) END AS predicted_sales
FROM ({FORECASTS_SQL})
"""


def load_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """One validated forecast table, stored partitioned by model."""
    table = ingest.forecast_table(tables.read_forecast_rows(spark, base))
    return store.publish_and_read(table, spark, "forecasts", partition_by=["model"], columns=ingest.FORECAST_COLUMNS)


CLIP_PREDICTIONS_SQL = """
SELECT date, item_id, store_id, actual_sales,
       CASE WHEN predicted_sales IS NULL OR isnan(predicted_sales) THEN NULL ELSE greatest(0.0, predicted_sales) END AS predicted_sales,
       model
FROM forecast_rows
"""


def clip_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Every stored forecast row with its prediction clipped below at zero."""
    rows = tables.read_forecast_rows(spark, base)
    return rows.withColumn("predicted_sales", clip_zero("predicted_sales"))


METRICS_BY_MODEL_SQL = f"SELECT model, {_METRICS} FROM ({FORECASTS_SQL}) GROUP BY model"


def metrics_by_model(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE and MAPE of every model's stored forecasts."""
    return evaluate.metrics(common.forecasts(spark, base), ["model"])


METRICS_BY_STORE_MODEL_SQL = f"SELECT model, store_id, {_METRICS} FROM ({FORECASTS_SQL}) GROUP BY model, store_id"


def metrics_by_store_model(spark: SparkSession, base: str) -> DataFrame:
    """The same scores per model and store."""
    return evaluate.metrics(common.forecasts(spark, base), ["model", "store_id"])


COMPARE_MODELS_COMMON_SQL = f"""
WITH f AS ({FORECASTS_SQL}),
k AS (
  SELECT item_id, store_id, date FROM f
  WHERE actual_sales IS NOT NULL AND predicted_sales IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM f)
)
SELECT model, {_METRICS} FROM f SEMI JOIN k USING (item_id, store_id, date) GROUP BY model
"""


def compare_models_common(spark: SparkSession, base: str) -> DataFrame:
    """Model scores on the series and days every model forecasts."""
    return evaluate.metrics_on_common_keys(common.forecasts(spark, base))


RMSE_BY_SERIES_SQL = f"""
SELECT model, store_id, item_id,
  count(CASE WHEN actual_sales IS NOT NULL AND predicted_sales IS NOT NULL THEN 1 END) AS n,
  sqrt(avg(CASE WHEN actual_sales IS NOT NULL AND predicted_sales IS NOT NULL
           THEN (actual_sales - predicted_sales) * (actual_sales - predicted_sales) END)) AS rmse
FROM ({FORECASTS_SQL}) GROUP BY ALL
"""


def rmse_by_series(spark: SparkSession, base: str) -> DataFrame:
    """Forecast RMSE of every model on every series."""
    return evaluate.rmse_by_series(common.forecasts(spark, base))


COMMON_ITEMS_SQL = """
SELECT item_id, store_id FROM forecast_rows GROUP BY ALL
HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM forecast_rows)
"""


def common_items(spark: SparkSession, base: str) -> DataFrame:
    """Series every model forecasts."""
    return evaluate.common_series(common.forecasts(spark, base))


PICK_SERIES_SQL = f"SELECT * FROM ({COMMON_ITEMS_SQL}) ORDER BY item_id, store_id LIMIT 1"


def pick_series(spark: SparkSession, base: str) -> DataFrame:
    """One series common to all models, the smallest ids first."""
    return evaluate.pick_series(common.forecasts(spark, base))


_ALIGN = """max(actual_sales) AS actual_sales,
  max(CASE WHEN model = 'boosting' THEN predicted_sales END) AS boosting,
  max(CASE WHEN model = 'seasonal' THEN predicted_sales END) AS seasonal,
  max(CASE WHEN model = 'sequence' THEN predicted_sales END) AS sequence"""

SERIES_COMPARISON_SQL = f"""
WITH f AS ({FORECASTS_SQL}), p AS ({PICK_SERIES_SQL})
SELECT date, {_ALIGN} FROM f SEMI JOIN p USING (item_id, store_id) GROUP BY date
"""


def series_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Actuals and each model's forecast by day for the picked series."""
    return evaluate.series_comparison(common.forecasts(spark, base))


PANEL_COMPARISON_SQL = f"""
WITH f AS ({FORECASTS_SQL}),
firsts AS (
  SELECT store_id, item_id FROM (
    SELECT store_id, item_id, row_number() OVER (PARTITION BY store_id ORDER BY item_id) AS r
    FROM (SELECT DISTINCT store_id, item_id FROM f WHERE model = 'boosting')
  ) WHERE r <= 4
)
SELECT store_id, item_id, date, {_ALIGN}
FROM f SEMI JOIN firsts USING (store_id, item_id) GROUP BY store_id, item_id, date
"""


def panel_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Actuals and forecasts for the first four items of every store."""
    return evaluate.panel_comparison(common.forecasts(spark, base))


def boosting_forecast(spark: SparkSession, base: str, model: str = "boosting") -> DataFrame:
    rows = common.forecasts(spark, base)
    return rows.where(F.col("model") == F.lit(model))


SUBMISSION_IDS_SQL = f"""
WITH f AS (SELECT * FROM ({FORECASTS_SQL}) WHERE model = 'boosting'),
n AS (
  SELECT item_id || '_' || store_id AS base, predicted_sales,
         'F' || CAST(row_number() OVER (PARTITION BY item_id, store_id ORDER BY date, predicted_sales) AS VARCHAR) AS day_col
  FROM f
)
SELECT base || '_evaluation' AS id, day_col, predicted_sales AS value FROM n
UNION ALL
SELECT base || '_validation' AS id, day_col, predicted_sales AS value FROM n
"""


def submission_ids(spark: SparkSession, base: str) -> DataFrame:
    """Both id forms of every boosting series with day numbers, before the pivot."""
    return submission.submission_ids(boosting_forecast(spark, base))


def _submission_file_sql() -> str:
    cols = ", ".join(f"coalesce(max(CASE WHEN s.day_col = 'F{n}' THEN s.value END), 0.0) AS F{n}" for n in range(1, 29))
    return f"""
WITH s AS ({SUBMISSION_IDS_SQL}),
t AS (SELECT id, row_number() OVER () AS r FROM submission_template)
SELECT t.id, {cols}
FROM t LEFT JOIN s ON s.id = t.id
GROUP BY t.id, t.r ORDER BY t.r
"""


SUBMISSION_FILE_SQL = _submission_file_sql()


def submission_file(spark: SparkSession, base: str, model: str = "boosting") -> DataFrame:
    """The wide submission of one model, written as one headered CSV file.

    Fails when a series has two different forecasts for one day.
    """
    rows = tables.read_forecast_rows(spark, base).where(F.col("model") == F.lit(model))
    return write_submission(spark, base, rows)


def write_submission(spark: SparkSession, base: str, forecast: DataFrame) -> DataFrame:
    """Fill the template with (item_id, store_id, date, predicted_sales) and write it as one headered CSV file."""
    out = submission.submission(forecast, tables.read_template(spark, base))
    path = store.publish(out, store.table_root(spark, "submission"), fmt="csv", options={"header": "true"})
    return spark.read.schema(tables.TEMPLATE_SCHEMA).option("header", "true").csv(path)


def blended_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """The stored models' forecasts side by side with their blend and the store's weights."""
    last_day = tables.read_forecast_rows(spark, base).agg(F.max("date")).first()[0]
    return blending.blend(blending.side_by_side(common.forecasts(spark, base), last_day))


def blend_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """One blended forecast per series and day, also stored as forecasts of the model ``blend`` with its test scores."""
    blended = store.publish_and_read(blended_forecasts(spark, base), spark, "blend")
    rows = blended.withColumn("model", F.lit("blend")).select(*ingest.FORECAST_COLUMNS)
    store.publish(rows, store.table_root(spark, "blend_forecasts"))
    store.publish(blending.held_out_scores(blended), store.table_root(spark, "blend_scores"))
    weights = [f"weight_{m}" for m in evaluate.COMPARED_MODELS]
    return blended.select("item_id", "store_id", "date", "split", "actual_sales", "predicted_sales", *weights)


def blend_scores(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE and MAPE of the blend and of each model on the days that taught no weight."""
    return blending.held_out_scores(blended_forecasts(spark, base))


REPORTED_MODELS = ["boosting", "seasonal", "sequence", "glm"]

FINAL_MODEL_REPORT_SQL = f"""
WITH scores AS (SELECT model, {_METRICS} FROM ({FORECASTS_SQL}) GROUP BY model)
SELECT l.model, s.model IS NOT NULL AS found, coalesce(s.n, 0) AS n, s.rmse, s.mae
FROM (VALUES ('boosting'), ('seasonal'), ('sequence'), ('glm')) l(model) LEFT JOIN scores s USING (model)
"""


def report_results(spark: SparkSession, locations: list[str], models: list[str]) -> DataFrame:
    """Score separately stored results, and write the scores as one headered CSV file."""
    found = results.read_results(spark, locations, models, tables.FORECAST_ROWS_SCHEMA)
    report = evaluate.results_report(spark, found)
    path = store.publish(report.coalesce(1), store.table_root(spark, "model_report"), fmt="csv", options=store.EXACT_CSV)
    return spark.read.schema(report.schema).options(**store.EXACT_CSV).csv(path)


def final_model_report(spark: SparkSession, base: str, models: list[str] = REPORTED_MODELS) -> DataFrame:
    """Store every model's forecasts as a result of its own, then compare the listed models.

    Results are looked for at the archive first, which need not exist, then where they were just stored.
    """
    forecasts = common.forecasts(spark, base)
    here = store.new_folder(spark, "results")
    for (model,) in forecasts.select("model").distinct().collect():  # a handful of names
        results.store_result(forecasts.where(F.col("model") == F.lit(model)).select(tables.FORECAST_ROWS_SCHEMA.names), f"{here}/current", model)
    return report_results(spark, [f"{here}/archive", f"{here}/current"], models)


# A row's member at each level, by the columns that the level's members share.
_MEMBER_SQL = " ".join(f"WHEN '{level}' THEN concat_ws('|', '', {', '.join(keys or ['NULL'])})" for level, keys in hierarchy.LEVELS.items())
_LEVELS_SQL = ", ".join(f"('{level}')" for level in hierarchy.LEVELS)

HIERARCHY_SCALED_ERROR_SQL = f"""
WITH pairs AS (SELECT * FROM ({FORECASTS_SQL}) WHERE actual_sales IS NOT NULL AND predicted_sales IS NOT NULL),
past_days AS (SELECT date, wm_yr_wk FROM calendar_days WHERE date < (SELECT min(date) FROM forecast_rows)),
past AS (SELECT * FROM ({common.LONG_SALES_SQL}) SEMI JOIN past_days USING (date)),
series AS (
  SELECT m.model, w.*, l.level, CASE l.level {_MEMBER_SQL} END AS member
  FROM (SELECT DISTINCT item_id, store_id, dept_id, cat_id, state_id FROM sales_wide) w
  JOIN (SELECT DISTINCT model, item_id, store_id FROM pairs) m USING (item_id, store_id), (VALUES {_LEVELS_SQL}) l(level)
),
errors AS (
  SELECT model, level, member, avg(error * error) AS squared_error FROM (
    SELECT s.model, s.level, s.member, p.date, sum(p.actual_sales - p.predicted_sales) AS error
    FROM series s JOIN pairs p USING (model, item_id, store_id) GROUP BY ALL
  ) GROUP BY ALL
),
sold AS (
  SELECT s.model, s.level, s.member, p.date, sum(p.sales) AS units FROM series s JOIN past p USING (item_id, store_id) GROUP BY ALL
),
starts AS (SELECT model, level, member, min(date) AS first_day FROM sold WHERE units > 0 GROUP BY ALL),
changes AS (
  SELECT model, level, member, avg(change * change) AS change FROM (
    SELECT model, level, member, units - lag(units) OVER (PARTITION BY model, level, member ORDER BY date) AS change
    FROM (
      SELECT s.model, s.level, s.member, d.date, coalesce(sold.units, 0) AS units
      FROM starts s JOIN past_days d ON d.date >= s.first_day
      LEFT JOIN sold ON sold.model = s.model AND sold.level = s.level AND sold.member = s.member AND sold.date = d.date
    )
  ) GROUP BY ALL
),
prices AS (SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price FROM sell_prices WHERE sell_price > 0 GROUP BY ALL),
weights AS (
  SELECT s.model, s.level, s.member, coalesce(sum(p.sales * coalesce(prices.sell_price, 0)), 0) AS weight
  FROM series s
  LEFT JOIN (SELECT * FROM past JOIN past_days USING (date) WHERE date >= (SELECT max(date) FROM past_days) - 27) p USING (item_id, store_id)
  LEFT JOIN prices ON prices.item_id = s.item_id AND prices.store_id = s.store_id AND prices.wm_yr_wk = p.wm_yr_wk
  GROUP BY ALL
),
levels AS (
  SELECT model, level, count(*) FILTER (WHERE change > 0) AS members,
    CASE WHEN sum(weight) FILTER (WHERE change > 0) > 0
         THEN sum(weight * sqrt(squared_error / change)) FILTER (WHERE change > 0) / sum(weight) FILTER (WHERE change > 0) END AS scaled_error
  FROM errors JOIN weights USING (model, level, member) LEFT JOIN changes USING (model, level, member) GROUP BY model, level
)
SELECT model, level, members, scaled_error FROM levels
UNION ALL
SELECT model, 'overall', CAST(sum(members) AS BIGINT), avg(scaled_error) FROM levels GROUP BY model
"""


def hierarchy_scaled_error(spark: SparkSession, base: str) -> DataFrame:
    """Each model's errors at twelve levels, scaled by past changes and weighted by revenue."""
    wide = tables.read_sales_wide(spark, base)
    days = hierarchy.past_days(tables.read_calendar(spark, base), wide.columns, common.first_forecast_date(spark, base))
    packed, _ = pack_days(wide.select(*tables.WIDE_ID_COLUMNS, *[d for d, _ in days]))
    pairs = common.forecasts(spark, base).dropna(subset=["actual_sales", "predicted_sales"])
    series = store.publish_and_read(hierarchy.with_models(dedupe_wide_by_series(packed, len(days)), pairs), spark, "past_sales")
    prices = ingest.clean_prices(tables.read_sell_prices(spark, base))
    return hierarchy.scaled_errors(series, pairs, [week for _, week in days[-hierarchy.REVENUE_DAYS :]], prices)
