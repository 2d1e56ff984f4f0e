"""Replace personal data in texts by format-preserving pseudonyms.

Addresses, numbers and dates are found by pattern, validated, and permuted with a keyed Feistel network
within their own format: a card number becomes another valid card number, a date another date. Equal
values get equal pseudonyms in every document, and different values of one format stay different.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import documents

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}+@(?:[A-Za-z0-9\-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])"
ADDRESS = rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9\-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9\-])"
# Day or month first; with points the day always is.
WRITTEN_DATE = r"(?<![0-9./\-])(?:[0-3]?[0-9]\.[01]?[0-9]\.|[0-3]?[0-9]/[0-3]?[0-9]/)(?:19|20)[0-9]{2}(?![0-9]|[./\-][0-9])"
SOCIAL = r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])"
# Numbers in a known format end with it; others take in every group of digits that follows.
PHONE = (
    r"(?<![0-9])\+[0-9]{1,3}[ .\-]?(?:\([0-9]{3}\)|[0-9]{3})[ .\-]?[0-9]{3}[ .\-][0-9]{4}(?![0-9])"
    r"|(?<![0-9])\+(?:3[34](?:[ .\-]?[0-9]){9}|(?:1|44)(?:[ .\-]?[0-9]){10})(?![0-9])|"
    r"(?<![0-9])\+[0-9]{1,3}[ .\-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .\-]?[0-9]{2,4}){2,4}(?![0-9])"
    r"|(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[.\-])[0-9]{3}[.\-][0-9]{4}(?![0-9])"
)
# Cards are written in one run, in groups of 4-6-5 or in groups of four. Other groups of four, and a last
# shorter one, may stand beside those of the card; which of them are the card, the check digit tells.
_FOURS = r"[0-9]{4}(?:(?: [0-9]{4}(?![0-9]|-[0-9])){3,}|(?:-[0-9]{4}(?![0-9])){3,})(?:[ \-][0-9]{1,3}(?![A-Za-z0-9]|[ .\-][0-9]))?"
_FORMS = rf"(?:[0-9]{{13,19}}|[0-9]{{4}} [0-9]{{6}} [0-9]{{5}}|[0-9]{{4}}-[0-9]{{6}}-[0-9]{{5}}|{_FOURS})(?![A-Za-z0-9])"
# Any other grouping counts only where none of these forms begins within it.
_GROUPED = rf"(?![0-9](?:[ \-]?[0-9]){{0,11}}[ \-]{_FORMS})[0-9](?:[ \-]?[0-9]){{12,18}}(?![A-Za-z0-9])"
CARD = rf"(?<![A-Za-z0-9])(?:{_FORMS}|{_GROUPED})"
FOUR_FOURS = r"(?<![0-9])(?=([0-9]{4}(?:[ \-][0-9]{4}){3})(?![0-9]))"
# Keys and access tokens: 20 or more letters and digits in quotes, or 16 or more after a name that says so.
_KEY_SIGNS = r"(?=[A-Za-z_\-]*+[0-9])[A-Za-z0-9_\-]"
_KEY_NAME = r"(?i:key|token|secret|password)[\"']?[ ]?[:=][ ]?[\"']?"
CREDENTIAL = (
    rf"(?<=[\"']){_KEY_SIGNS}{{20,}}+(?=[\"'])"
    rf"|(?<=[:=\"' ])(?=[A-Za-z0-9_\-]{{16}})(?<={_KEY_NAME}){_KEY_SIGNS}{{16,}}+"
)
ANY = "|".join((EMAIL, ADDRESS, DATE, WRITTEN_DATE, SOCIAL, PHONE, CARD, CREDENTIAL))
# Dates are permuted among this many days from the first one on: 200 x 365, to November 2099.
FIRST_DAY, YEARS, DAYS = "1900-01-01", 200, 365


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed only once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _keyed(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute_signs(value: Column, key: str) -> Column:
    """Permute a text within its format: digits stay digits, letters keep their case, other signs stay.

    The two halves are shifted in turn, sign by sign, by amounts drawn from the other half.
    """

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        stream = F.concat(_keyed(key, turn, F.lit("a"), other), _keyed(key, turn, F.lit("b"), other))

        def shift(stream: Column, sign: Column, i: Column) -> Column:
            code = F.ascii(sign)
            step = F.conv(F.substring(stream, (i % 60) * 2 + 1, F.lit(4)), 16, 10).cast("int")
            turned = lambda first, size: F.char(first + (code - first + step) % size)
            return (
                F.when(code.between(48, 57), turned(48, 10))
                .when(code.between(97, 122), turned(97, 26))
                .when(code.between(65, 90), turned(65, 26))
                .otherwise(sign)
            )

        return _with(stream, lambda s: F.array_join(F.transform(F.split(half, ""), lambda sign, i: shift(s, sign, i)), ""))

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("left"), F.substring(value, middle + 1, F.length(value)).alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        halves,
        lambda s, turn: F.struct(s["right"].alias("left"), shifted(s["left"], s["right"], turn).alias("right")),
        lambda s: F.concat(s["left"], s["right"]),
    )


def permute_number(value: Column, high: int, low: int, key: str) -> Column:
    """Permute a whole number from 0 up to ``high * low`` within that range."""

    def turn(s: Column, i: Column) -> Column:
        step = F.conv(F.substring(_keyed(key, i, s["b"]), 1, 12), 16, 10).cast("long")
        return F.struct(s["b"].alias("a"), ((s["a"] + step) % s["m"]).alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    start = F.struct(
        F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"), F.lit(high).cast("long").alias("m"), F.lit(low).cast("long").alias("n")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * low + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """Write new digits in the places of a value's digits."""

    def place(digits: Column, sign: Column, i: Column) -> Column:
        nth = F.length(_digits(F.substring(value, F.lit(1), i + 1)))
        return F.when(sign.between("0", "9"), F.substring(digits, nth, F.lit(1))).otherwise(sign)

    return _with(digits, lambda d: F.array_join(F.transform(F.split(value, ""), lambda sign, i: place(d, sign, i)), ""))


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid when it follows these digits."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _hidden_card(found: Column, key: str) -> Column:
    """``found`` with each valid card number in it replaced."""

    def hide(text: Column, card: Column) -> Column:
        digits = _digits(card)
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        valid = text.contains(card) & F.length(digits).between(13, 19) & (F.right(digits, F.lit(1)) == _with(body, check_digit))
        hidden = _refill(card, _with(permute_signs(body, key), lambda new: F.concat(new, check_digit(new))))
        return F.when(valid, F.replace(text, card, hidden)).otherwise(text)

    cards = F.array_distinct(F.concat(F.regexp_extract_all(found, F.lit(FOUR_FOURS), F.lit(1)), F.array(found)))
    return F.aggregate(cards, found, hide)


def _hidden_day(day: Column, key: str) -> Column:
    """Another day; null for days before 1900 or too late for the range, and for null."""
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    return F.when(number.between(0, YEARS * DAYS - 1), F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(number, YEARS, DAYS, key).cast("int")))


def _hidden_written_date(found: Column, key: str) -> Column:
    """The pseudonym of a date written day first, or month first where only that is a date.

    It is the same day as for the date's other forms, with zeros in front of short numbers unless ``found`` lacks one.
    """
    parts = F.split(found, "[./]")
    sign = F.when(found.contains("/"), "/").otherwise(".")
    padded = lambda n: F.lpad(n, 2, "0")
    read = lambda day, month: F.concat_ws("-", parts[2], padded(parts[month]), padded(parts[day])).try_cast("date")
    short = (F.length(parts[0]) == 1) | (F.length(parts[1]) == 1)

    def write(day: Column, first: Callable[[Column], Column], second: Callable[[Column], Column]) -> Column:
        number = lambda part: F.when(short, part(day).cast("string")).otherwise(padded(part(day).cast("string")))
        return F.concat(number(first), sign, number(second), sign, F.year(day).cast("string"))

    day_first = _with(_hidden_day(read(0, 1), key), lambda day: write(day, F.day, F.month))
    month_first = _with(_hidden_day(read(1, 0), key), lambda day: write(day, F.month, F.day))
    return F.when(read(0, 1).isNotNull(), day_first).when(sign == "/", month_first)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its validation stays as it is."""
    digits = _digits(found)
    # The first digit of an international number belongs to the country code.
    kept = F.when(found.startswith("+"), 1).otherwise(0)
    phone = _refill(found, F.concat(F.substring(digits, F.lit(1), kept), permute_signs(F.substring(digits, kept + 1, F.length(digits)), key)))
    octets = F.split(found, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o.cast("long"))
    written = lambda n: F.concat_ws(".", *((F.floor(n / (1 << s)) % 256).cast("string") for s in (24, 16, 8, 0)))
    address = _with(permute_number(number, 1 << 16, 1 << 16, key), written)
    date = _hidden_day(found.try_cast("date"), key).cast("string")
    suffix = F.substring_index(found, ".", -1)
    email = F.concat(permute_signs(F.substring(found, F.lit(1), F.length(found) - F.length(suffix) - 1), key), F.lit("."), suffix)
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(found.contains("@"), email)
        .when(whole(ADDRESS), address)
        .when(whole(DATE), F.coalesce(date, found))
        .when(whole(WRITTEN_DATE), F.coalesce(_hidden_written_date(found, key), found))
        .when(whole(SOCIAL), phone)
        .when(whole(PHONE), phone)
        .when(whole(CARD), _hidden_card(found, key))
        .otherwise(permute_signs(found, key))
    )


def hide_personal_data(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal data in each text; all rows and other columns stay as they are.

    ``key`` fixes the pseudonyms; who has it can link and undo them. ``count`` names a column to add (or
    replace) with the number of values replaced. A null text stays null, with a count of 0.
    """
    found = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    values = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    between = F.split(F.col(text), ANY, -1)
    joined = F.zip_with(between, F.col("_values"), lambda a, v: F.concat(a, F.coalesce(v["new"], F.lit(""))))
    changed = F.coalesce(F.size(F.filter("_values", lambda v: v["old"] != v["new"])), F.lit(0))
    hidden = F.when(F.size("_values") > 0, F.array_join(joined, "")).otherwise(F.col(text))
    order = [c for c in docs.columns if count is None or c.lower() != count.lower()]
    out = docs.withColumn("_values", values)
    columns = [hidden.alias(c) if c == text else F.col(c) for c in order]
    return out.select(*columns, *([F.greatest(changed, F.lit(0)).alias(count)] if count else []))


def private_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document's text with its personal data replaced, and how many values were."""
    return hide_personal_data(documents(spark, folder, "doc_id", "text"), key, count="n_replaced")
