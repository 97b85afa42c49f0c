"""Replacing personal data by pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IP addresses and dates
go through a keyed Feistel network over their own kind of value: the result
is again a valid value of that format, no two values share a pseudonym, and a
value gets the same one in every document.  Long numbers are cards only if their
beginning, length and check digit are right; others stay.  E-mail addresses and secrets,
which have no such range, get keyed digests.  All of it is Spark SQL.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import keep, read

#: A domain has at most 127 labels of 63 characters; without these bounds, long texts would exhaust the stack.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){0,125}\.[A-Za-z]{2,63}"
SECRET = r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\p{N}|\.\p{N})"
DAY, MONTH, YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
DATE = r"(?<![\p{N}-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\p{N}-])" \
       rf"|(?<!\p{{N}}|\p{{N}}[./])(?:{DAY}\.{MONTH}\.{YEAR}|{DAY}/{MONTH}/{YEAR}|{MONTH}/{DAY}/{YEAR})(?!\p{{N}}|[./]\p{{N}})"
#: No such number begins with 000, 666 or 9, or has a part of zeros only.
SOCIAL = r"(?<![\p{N}-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{N}-])"
#: Groups of four may go on, as when a year stands before a card number.
CARD = r"(?<!\p{N})(?:\d{13,19}|\d{4}([ -])(?:\d{6}\1\d{4,5}" \
       r"|\d{4}\1\d{4}(?:(?:\1\d{4}(?!\p{N}))+(?:\1\d{3}(?![ -]?\p{N}))?|\1\d{1,7})))(?!\p{N})"
#: Beginnings and lengths of the numbers that card networks give out.
ISSUED = r"^(?:4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]\d\d|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12}|3[47]\d{13}" \
         r"|3(?:0[0-5]|[689]\d)\d{11}|(?:6011|65\d\d|64[4-9]\d|35[2-8]\d)\d{12,15}|62\d{14,17})$"
PHONE = r"(?<![\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\p{N})" \
        r"|(?<![\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\p{N})"
PRIVATE = "|".join([EMAIL, SECRET, ADDRESS, DATE, SOCIAL, CARD, PHONE])

ROUNDS = 8
#: Dates are permuted within spans of 270 * 271 days, the first from 1900 to 2100.
DAYS = (270, 271)


def _number(digits: Column) -> Column:
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def _digest(key: Column, *parts) -> Column:
    return F.sha2(F.concat_ws("|", key, *parts), 256)


def feistel(high: Column, low: Column, highs: Column, lows: Column, key: Column, kind: str) -> Column:
    """Permute the pairs of ``high`` below ``highs`` and ``low`` below ``lows``.

    Each round adds to one half a keyed digest of the other, so the rounds can
    be undone one by one and no two pairs end up the same.
    """
    def step(state: Column, n: Column) -> Column:
        even = n % 2 == 0
        still = F.when(even, state.low).otherwise(state.high)
        drawn = F.conv(F.substring(_digest(key, F.lit(kind), highs, lows, n, still), 1, 14), 16, 10).cast("bigint")
        return F.struct(F.when(even, (state.high + drawn) % highs).otherwise(state.high).alias("high"),
                        F.when(even, state.low).otherwise((state.low + drawn) % lows).alias("low"))
    start = F.struct(high.cast("bigint").alias("high"), low.cast("bigint").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another number with as many digits, up to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = (F.length(digits) - half).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    pair = feistel(_number(F.substr(digits, F.lit(1), half)), _number(F.substr(digits, half + 1)),
                   power(half), power(rest), key, kind)
    return _let(pair, lambda p: F.concat(F.lpad(p.high.cast("string"), half, "0"),
                                         F.lpad(p.low.cast("string"), rest, "0")))


def check_digit(digits: Column) -> Column:
    """The Luhn digit that makes a valid card number of these digits."""
    size = F.length(digits)
    doubled = F.transform(F.sequence(F.lit(1), size), lambda i: _let(
        _number(F.substr(digits, i, F.lit(1))) * F.when((size - i) % 2 == 0, 2).otherwise(1),
        lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.pmod(-F.aggregate(doubled, F.lit(0).cast("bigint"), lambda total, d: total + d), F.lit(10))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, and all else in place."""
    def at(i: Column) -> Column:
        char = F.substr(value, i, F.lit(1))
        before = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9]", ""))
        return F.when(char.between("0", "9"), F.substr(digits, before, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")


def _card(value: Column, key: Column) -> Column:
    """``value`` with each valid card number in it replaced; other numbers stay."""
    gap, groups = F.regexp_extract(value, "[ -]", 0), F.split(value, "[ -]")
    join = lambda parts: F.call_function("array_join", parts, gap)

    def valid(part: Column) -> Column:
        return _let(F.array_join(part, ""), lambda digits: digits.rlike(ISSUED) & (
            check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == _number(F.substring(digits, -1, 1))))

    def renumber(digits: Column) -> Column:
        issuer, own = F.substring(digits, 1, 4), F.substr(digits, F.lit(5), F.length(digits) - 5)
        new = F.concat(issuer, permute_digits(own, key, "card"))
        return _let(new, lambda new: F.concat(new, check_digit(new).cast("string")))

    def step(state: Column, i: Column) -> Column:
        def go_on(card: Column) -> Column:
            new = _refill(join(card), _let(F.array_join(card, ""), renumber))
            return F.struct(
                F.concat(state.done, F.array(F.when(card.isNull(), F.element_at(groups, i)).otherwise(new))).alias("done"),
                F.when(card.isNull(), 0).otherwise(F.size(card) - 1).alias("skip"))
        starts = F.filter(F.array(F.slice(groups, i, 5), F.slice(groups, i, 4)),
                          lambda part: ((i == 1) | (F.size(part) >= 4)) & valid(part))
        return F.when(state.skip > 0, F.struct(state.done.alias("done"), (state.skip - 1).alias("skip"))).otherwise(
            _let(F.get(starts, F.lit(0)), go_on))
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(0).alias("skip"))
    return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, lambda state: join(state.done))


def _social(value: Column, key: Column) -> Column:
    """Another possible number: areas 1 to 899 without 666, groups from 1, serial numbers from 1."""
    part = F.split(value, "-")
    area, group, serial = (_number(part[i]) for i in range(3))
    pair = feistel(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1,
                   F.lit(898).cast("bigint"), F.lit(99 * 9999).cast("bigint"), key, "social")
    digits = lambda n, width: F.lpad(n.cast("string"), width, "0")
    return _let(pair, lambda p: F.concat_ws("-", digits(p.high + F.when(p.high >= 665, 2).otherwise(1), 3),
                                            digits(F.floor(p.low / 9999) + 1, 2), digits(p.low % 9999 + 1, 4)))


def _phone(value: Column, key: Column) -> Column:
    def renumber(digits: Column) -> Column:
        country = F.greatest(F.length(digits) - 10, F.lit(0))
        return F.concat(F.substr(digits, F.lit(1), country),
                        permute_digits(F.substr(digits, country + 1), key, "phone"))
    return _refill(value, _let(F.regexp_replace(value, "[^0-9]", ""), renumber))


def _address(value: Column, key: Column) -> Column:
    part = F.split(value, r"\.")
    byte = lambda i: part[i].cast("bigint")
    size = F.lit(65536).cast("bigint")
    pair = feistel(byte(0) * 256 + byte(1), byte(2) * 256 + byte(3), size, size, key, "address")
    return _let(pair, lambda p: F.concat_ws(".", *[
        x.cast("string") for half in (p.high, p.low) for x in (F.shiftright(half, 8), half % 256)]))


def _date(value: Column, key: Column) -> Column:
    """Another date written like ``value``: year-month-day, day.month.year, day/month/year or month/day/year.

    With slashes, the month comes first only if the date makes no sense otherwise.
    """
    start, span = F.lit("1900-01-01").cast("date"), DAYS[0] * DAYS[1]
    part = F.split(value, "[-./]")
    iso, month_first = value.contains("-"), value.contains("/") & (_number(part[1]) > 12)

    def permuted(day: Column) -> Column:
        highs, lows = (F.lit(n).cast("bigint") for n in DAYS)
        pair = feistel(F.floor(day / DAYS[1]), day % DAYS[1], highs, lows, key, "date")
        return _let(pair, lambda p: (p.high * DAYS[1] + p.low).cast("int"))

    def move(day: Column) -> Column:
        # A date with the month first must stay one that can't be read otherwise: go on until it is.
        done = lambda at, i: (i > 1) & (F.dayofmonth(F.date_add(start, at)) > 12)
        last = F.when(month_first, 60).otherwise(1)
        return F.aggregate(F.sequence(F.lit(1), last), day, lambda at, i: F.when(done(at, i), at).otherwise(permuted(at)))

    def written(date: Column) -> Column:
        width = F.when(F.length(value) == 10, 2).otherwise(1)
        day, month = (F.when((width == 1) | (n > 9), n.cast("string")).otherwise(F.concat(F.lit("0"), n.cast("string")))
                      for n in (F.dayofmonth(date), F.month(date)))
        year = F.year(date).cast("string")
        return (F.when(iso, date.cast("string")).when(month_first, F.concat_ws("/", month, day, year))
                .when(value.contains("/"), F.concat_ws("/", day, month, year)).otherwise(F.concat_ws(".", day, month, year)))
    read = F.when(iso, value).when(month_first, F.concat_ws("-", part[2], part[0], part[1])).otherwise(
        F.concat_ws("-", part[2], part[1], part[0]))
    return _let(F.datediff(read.try_cast("date"), start), lambda day: F.when(
        day.between(0, span - 1), _let(F.date_add(start, move(day)), written)).otherwise(value))


def _email(value: Column, key: Column) -> Column:
    name = F.lower(value)
    return F.concat(F.lit("user-"), F.substring(_digest(key, F.lit("email"), name), 1, 16), F.lit("@mail-"),
                    F.substring(_digest(key, F.lit("domain"), F.substring_index(name, "@", -1)), 1, 8),
                    F.lit(".invalid"))


def _secret(value: Column, key: Column) -> Column:
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(value) / 128).cast("int")), lambda n: F.sha2(
        F.concat_ws("|", key, F.lit("secret"), n, F.lower(value)), 512))
    new = F.substr(F.array_join(blocks, ""), F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(new)).otherwise(new)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value found by ``PRIVATE``."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), _email(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(SOCIAL), _social(value, key))
            .when(whole(CARD), _card(value, key))
            .when(whole(SECRET), _secret(value, key))
            .otherwise(_phone(value, key)))


def pseudonymize(text: Column, key: Column) -> Column:
    """``text`` with all personal data replaced, and nothing else changed."""
    def replace(found: Column) -> Column:
        parts = F.zip_with(F.split(text, PRIVATE, -1), found, lambda plain, value: F.concat(
            plain, F.when(value.isNull(), "").otherwise(pseudonym(value, key))))
        return F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text)
    return _let(F.regexp_extract_all(text, F.lit(PRIVATE), 0), replace)


def session_key(spark: SparkSession) -> str:
    """The key in ``spark.fundlens.pseudonymKey``; without it, a new one for each run."""
    return spark.conf.get("spark.fundlens.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in every whole text, keeping all rows and columns.

    ``docs`` needs ``text``.  Equal values get equal pseudonyms in all documents
    and all runs with the same ``key``.  Null and empty texts stay as they are.
    A column ``n_chars``, if there, is counted anew.

    The key is written to a table in the shared folder and read from there, so
    that query plans and event logs don't show it.  Whoever can read that folder
    can read the key.
    """
    held = keep(docs.sparkSession.createDataFrame([(key,)], "key string"), "pseudonym-key")
    columns = docs.columns
    docs = docs.withColumn("pseudonym key", held.scalar())
    docs = docs.withColumn("text", pseudonymize(F.col("text"), F.col("pseudonym key"))).select(columns)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def pseudonymize_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every document, with pseudonyms for personal data."""
    return pseudonymize_documents(read(spark, tables_dir, "documents").select("doc_id", "text"), session_key(spark))
