"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

A Feistel network permutes the values of a format under a secret key: equal values
get equal pseudonyms in every document, different values different ones, and a
card number still passes its check. Everything is built from Spark's own functions.

Found and validated: payment card numbers (13 to 19 digits that pass the Luhn
check), phone numbers with a country code or in national groups, social security
numbers, IPv4 addresses, dates, e-mail addresses (their local part) and
hexadecimal secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_OPEN, _SHUT = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
CARD = r"(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}|\d{13,19})"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
#: Other groupings behind a country code: 9 to 15 digits in all.
ABROAD = r"\+[1-9](?:\)?[ ./-]?\(?\d){8,14}"
#: Ten digits in groups of 3, 3 and 4, with or without the long-distance 1.
TEN_DIGITS = r"(?<!\d[.-])(?:1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
#: Five pairs of digits, or an area code that starts with 0 and is set apart from the rest: 9 to 11 digits in all.
PAIRS = r"(?<!\d[.-])0[1-9](?:[ .-]\d\d){4}"
AREA_CODE = r"(?<!\d[.-])(?=0\d{1,4}[) ./-])0[1-9](?:\)?[ ./-]?\d){7,9}"
#: Digits that a phone number keeps: the country code with a 0 dialled only within the country, the long-distance 1, or that 0.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})0?"
DIALLED = r"^(?:1(?=\d{10}$)|0)"
#: Social security numbers that can be valid.
SSN = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
IPV4 = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
DAY_FIRST = r"\d{2}[./]\d{2}[./]\d{4}"
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9.-]{1,250}\.[A-Za-z]{2,24}"
SECRET = r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})"
FOUND = f"{_OPEN}(?:{EMAIL}|{SECRET}|{CARD}|{SSN}|{PAIRS}|{IPV4}|{ISO_DATE}|{DAY_FIRST}|{TEN_DIGITS}|{AREA_CODE}|{ABROAD}){_SHUT}|{PHONE}(?!\\d)"

ROUNDS = 8
#: Dates are permuted within the 400 years from here, which have 189 * 773 days.
FIRST_DATE, DATE_LEFT, DATE_RIGHT = "1800-01-01", 189, 773
#: Of these, 9 * 9833 lie behind the 12th of their month, in 4,800 months.
LATE_LEFT, LATE_RIGHT, MONTHS = 9, 9833, 4800


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint")


def _permute_number(left: Column, right: Column, a: int, b: int, key: str, kind: str) -> Column:
    """A permutation of all pairs of 0..a-1 and 0..b-1, as a struct of ``l`` and ``r``."""
    def step(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, F.pmod(s["l"] + _number(_digest(key, F.lit(kind), i, s["r"])), F.lit(a))).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise(F.pmod(s["r"] + _number(_digest(key, F.lit(kind), i, s["l"])), F.lit(b))).alias("r"))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _shift(text: Column, digest: Column, letters: int) -> Column:
    """Moves each digit and each of the first ``letters`` letters within its kind, by the digest's bytes."""
    def moved(char: Column, i: Column) -> Column:
        code = F.ascii(char)
        by = F.conv(F.substring(digest, 1 + 2 * (i % 32), F.lit(2)), 16, 10).cast("int")
        turn = lambda first, n: F.char(first + F.pmod(code - first + by, F.lit(n)))
        return (F.when(char.between("0", "9"), turn(48, 10)).when(char.between("a", chr(96 + letters)), turn(97, letters))
                .when(char.between("A", chr(64 + letters)), turn(65, letters)).otherwise(char))

    return F.concat_ws("", F.transform(F.split(text, ""), moved))


def _permute_text(text: Column, key: str, kind: str, letters: int = 26) -> Column:
    """A permutation of strings that keeps the kind of each character; the halves take turns."""
    half = F.floor(F.length(text) / 2).cast("int")

    def step(s: Column, i: Column) -> Column:
        return F.struct(s["r"].alias("l"), _shift(s["l"], _digest(key, F.lit(kind), i, s["r"]), letters).alias("r"))

    start = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.length(text)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["l"], s["r"]))


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a number to which the check digit is still to be added."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in turn."""
    return F.concat_ws("", F.transform(F.split(form, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substring(digits, F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c)))


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    valid = F.pmod(_luhn(body) + F.substring(digits, -1, 1).cast("int"), F.lit(10)) == 0
    new = _permute_text(body, key, "card")
    # The array of one element names the permuted digits, so that they are computed once.
    filled = F.transform(F.array(new), lambda n: _refill(value, F.concat(n, F.pmod(-_luhn(n), F.lit(10)).cast("string"))))[0]
    return F.when(valid, filled).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Permutes the digits of the number itself, so that it gets the same ones in every form it is written in."""
    digits = F.regexp_replace(value, r"\D", "")
    kept = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise(F.regexp_extract(digits, DIALLED, 0))
    own = F.substring(digits, F.length(kept) + 1, F.length(digits))
    return F.transform(F.array(F.concat(kept, _permute_text(own, key, "phone"))), lambda new: _refill(value, new))[0]


def _social_security(value: Column, key: str) -> Column:
    """Permutes among the numbers that can be valid."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    place = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    new = _permute_number(place, serial - 1, 898 * 99, 9999, key, "ssn")

    def text(n: Column) -> Column:
        number = F.floor(n["l"] / 99) + 1
        return F.format_string("%03d-%02d-%04d", number + (number > 665).cast("int"), n["l"] % 99 + 1, n["r"] + 1)

    return F.transform(F.array(new), text)[0]


def _address(value: Column, key: str) -> Column:
    part = [F.split_part(value, F.lit("."), F.lit(i)).cast("int") for i in range(1, 5)]
    new = _permute_number(part[0] * 256 + part[1], part[2] * 256 + part[3], 1 << 16, 1 << 16, key, "ipv4")
    text = F.transform(F.array(new), lambda n: F.concat_ws(".", *(x.cast("string") for s in (n["l"], n["r"]) for x in (F.floor(s / 256), s % 256))))[0]
    return F.when(F.greatest(*part) < 256, text).otherwise(value)


def _date(value: Column, key: str, form: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DATE).cast("date"))
    new = _permute_number(F.floor(day / DATE_RIGHT), day % DATE_RIGHT, DATE_LEFT, DATE_RIGHT, key, "date")
    text = F.transform(F.array(new), lambda n: F.date_format(F.date_add(F.lit(FIRST_DATE).cast("date"), (n["l"] * DATE_RIGHT + n["r"]).cast("int")), form))[0]
    return F.when(day.between(0, DATE_LEFT * DATE_RIGHT - 1), text).otherwise(value)


def _month_first(value: Column, key: str) -> Column:
    """A date that can only be read as month/day, permuted among such dates, so that none meets the pseudonym of a day/month date."""
    first = F.lit(FIRST_DATE).cast("date")
    date = F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).cast("date")
    # Late days are numbered through: the twelve early ones of each month up to the date's own don't count.
    place = F.datediff(date, first) - 12 * ((F.year(date) - F.year(first)) * 12 + F.month(date))
    new = _permute_number(F.floor(place / LATE_RIGHT), place % LATE_RIGHT, LATE_LEFT, LATE_RIGHT, key, "month first")

    def text(n: Column) -> Column:
        about = F.floor(n * MONTHS / (LATE_LEFT * LATE_RIGHT)).cast("int")
        begun = F.filter(F.sequence(about - 1, about + 1), lambda m: F.datediff(F.add_months(first, m), first) - 12 * m <= n)
        return F.date_format(F.date_add(first, (n + 12 * (F.array_max(begun) + 1)).cast("int")), "MM/dd/yyyy")

    made = F.transform(F.transform(F.array(new), lambda n: n["l"] * LATE_RIGHT + n["r"]), text)[0]
    return F.when((F.dayofmonth(date) > 12) & place.between(0, LATE_LEFT * LATE_RIGHT - 1), made).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its format's check stays as it is."""
    is_ = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local = F.split_part(value, F.lit("@"), F.lit(1))
    return (F.when(value.contains("@"), F.concat(_permute_text(local, key, "email"), F.substring(value, F.length(local) + 1, F.length(value))))
            .when(is_(CARD), _card(value, key))
            .when(is_(SSN), _social_security(value, key))
            .when(is_(IPV4), _address(value, key))
            .when(is_(ISO_DATE), _date(value, key, "yyyy-MM-dd"))
            .when(is_(r"\d\d\.\d\d\.\d{4}"), _date(value, key, "dd.MM.yyyy"))
            .when(is_(r"\d\d/(?:0\d|1[0-2])/\d{4}"), _date(value, key, "dd/MM/yyyy"))
            .when(is_(r"\d\d/\d\d/\d{4}"), _month_first(value, key))
            .when(value.startswith("+") | is_(TEN_DIGITS) | is_(AREA_CODE), _phone(value, key))
            .when(is_(SECRET), _permute_text(value, key, "secret", 6)).otherwise(value))


def pseudonymize(docs: DataFrame, key: str, text: str = "text", changed: str | None = None) -> DataFrame:
    """``docs`` with every found value in ``text`` replaced; ``changed`` names a column for how many were.

    ``key`` is the secret that links values across documents; without it they
    can't be traced back. Null and empty texts stay as they are, as do all other
    columns and rows. The replaced text has the length of the original but for
    IPv4 addresses.
    """
    old = F.col(text)
    hits = F.regexp_extract_all(old, F.lit(FOUND), F.lit(0))
    temp = "_made"
    while temp in docs.columns:
        temp += "_"
    both = F.transform(hits, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    made = F.when(old.rlike("[0-9@]") & old.rlike(FOUND), F.struct(F.split(old, FOUND, -1).alias("between"), both.alias("values")))
    filled = F.concat_ws("", F.flatten(F.zip_with(f"{temp}.between", f"{temp}.values", lambda a, v: F.array(a, F.coalesce(v["new"], F.lit(""))))))
    out = docs.withColumn(temp, made).withColumn(text, F.when(F.col(temp).isNull(), old).otherwise(filled))
    if changed:
        out = out.withColumn(changed, F.coalesce(F.size(F.filter(f"{temp}.values", lambda v: v["old"] != v["new"])), F.lit(0)).cast("bigint"))
    return out.drop(temp)
