"""Format-preserving pseudonyms for personal data, with DataFrame functions alone.

Phone, card, account and identity numbers, dates and IPv4 addresses are permuted
within their own format by a keyed Feistel network: equal values get equal
pseudonyms in every document, different ones stay different, and punctuation stays.
E-mail and IPv6 addresses and credentials have no such format and become keyed digests.

Only values that prove to be personal change. A card number must pass the Luhn check and
an account number (IBAN) its check digits, and their pseudonyms pass them too. A date must be on the
calendar, and a phone number must be written as one: with a country code, an area code in brackets or
its groups apart. Ten bare digits count only after a word such as "phone". All other numbers, such as
measurements, totals and book numbers, stay.

Without the key nobody can undo a pseudonym. Each part of a number feeds a keyed
hash that is added to the other part, ROUNDS times in turn. The key reaches the tasks as data: it
stands in no query plan, and so in no event log.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: No letter, digit or decimal places follow.
END = r"(?!\w|[.,]\d)"
EMAIL = r"[\w.+-]++@[\w-]++(?:\.[\w-]++)++"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}(?!\w)"
#: Tokens that name their issuer or kind by how they begin.
TOKEN_START = r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk[_-]|AIza|eyJ)"
ISSUED_TOKEN = TOKEN_START + r"(?=[\w.-]*\d)[\w-]{16,}+(?:\.[\w-]++)*+"
HEX_TOKEN = r"[0-9A-Fa-f]{32,64}(?!\w)"
#: In prose a colon may follow these words too, so other names than those of passwords then need a value with a digit.
SECRET_NAME = (r"(?i:(?:password|passwd|secret|token|api[_-]?key)[\"']?\s?=\s?|(?:password|passwd)[\"']?:\s?"
               r"|(?:secret|token|api[_-]?key)[\"']?:\s?(?=[\"']?[^\s\"',;&]*\d))[\"']?")
SECRET = SECRET_NAME + r"[^\s\"',;&]++"
IPV6 = r"(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
#: A time of day may follow a date directly.
DATE = r"(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!(?!T\d\d:)\w)"
IBAN = r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4})(?: (?=[A-Z]{0,3}\d)[0-9A-Z]{4}){2,6}(?: (?=[A-Z]{0,2}\d)[0-9A-Z]{1,3})?)(?!\w)"
CARD = r"(?:\d{13,19}|\d{4}(?:-\d{4}){3}|\d{4}(?: \d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})" + END
PHONE = r"(?:(?:\+\d{1,3}|1)[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]?|[2-9]\d\d(?:-[2-9]\d\d-|\.[2-9]\d\d\.| [2-9]\d\d[ -]))\d{4}" + END
NAMED_PHONE = r"(?<=(?i:phone|mobile|call|cell|tel|fax)[.:]{0,2} {0,2})\d{10}" + END
IDENTITY = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}" + END
ABROAD = r"\+(?!\d+[.,]\d+(?![ ./-]?\d))\d(?:[ ()./-]{0,2}\d){6,14}" + END
#: A value starts where no letter, digit or decimal point after a digit stands before it. Where two kinds fit, the earlier one counts.
ANY = r"(?<![A-Za-z0-9])(?<!\d[.,])(?:" + "|".join(
    (EMAIL, ACCESS_KEY, ISSUED_TOKEN, HEX_TOKEN, SECRET, IPV6, IPV4, DATE, IBAN, PHONE, CARD, NAMED_PHONE, IDENTITY, ABROAD)) + ")"
#: What every text with such a value holds; most texts don't, and are left alone after this quick look.
HINT = rf"[0-9@]|{SECRET_NAME}|[A-Fa-f]{{32}}|AKIA"

#: Dates from 1920 to 2039 are permuted among themselves; a personal date is hardly ever an earlier or later one.
FIRST_DAY, DAY_PARTS = "1920-01-01", (90, 487)


def _let(value: Column, then) -> Column:
    """then(value), with value computed once."""
    return F.transform(F.array(value), then)[0]


def _keyed(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts]), 256)


def feistel(key: Column, kind: Column, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A permutation of pairs (left, right), 0 <= left < left_size and 0 <= right < right_size, as a struct."""

    def turn(state: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_keyed(key, kind, i, state["b"]), 1, 14), 16, 10).cast("long")
        mixed = F.pmod(state["a"] + noise, F.when(i % 2 == 0, left_size).otherwise(right_size))
        return F.struct(state["b"].alias("a"), mixed.alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(key: Column, kind: str, digits: Column) -> Column:
    """Digits of any length from 2 to 36, permuted among all strings of that length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(
        key, F.concat_ws("/", F.lit(kind), size.cast("string")),
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size), power(half), power(size - half),
    )
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), size - half, "0")))


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes digits."""
    value = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, value(i)).otherwise(value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + doubled(i))
    return F.pmod(-total, F.lit(10)).cast("string")


def _fill(found: Column, digits: Column) -> Column:
    """found with its digits replaced in turn, and all other characters in place."""
    seen = lambda i: F.length(F.regexp_replace(F.substring(found, F.lit(1), i), r"\D", ""))
    at = lambda i: F.substring(found, i, F.lit(1))
    each = lambda i: F.when(at(i).rlike(r"\d"), F.substring(digits, seen(i), F.lit(1))).otherwise(at(i))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), each), "")


def _number(key: Column, found: Column) -> Column:
    """A phone or identity number with its digits permuted; a country code stays."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, _let(permute_digits(key, "number", F.regexp_replace(rest, r"\D", "")), lambda new: _fill(rest, new)))


def _card(key: Column, found: Column) -> Column:
    """A card number as another one that passes the Luhn check; what doesn't pass it, or begins as a book number, stays."""
    digits = F.regexp_replace(found, r"\D", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    is_card = (luhn_digit(body) == F.substring(digits, -1, 1)) & ~digits.rlike(r"^(?:97[89]\d{10}|0+)$")
    return F.when(is_card, _let(permute_digits(key, "card", body), lambda d: _fill(found, F.concat(d, luhn_digit(d))))).otherwise(found)


def _account_rest(account: Column) -> Column:
    """An account number's remainder by 97, its first four characters last and letters as 10 to 35. It is 1 if the number is valid."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    value = lambda c: F.when(c.rlike(r"\d"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.rlike(r"\d"), 10).otherwise(100) + F.coalesce(value(c), F.lit(0))) % 97
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step)


def _account(key: Column, found: Column) -> Column:
    """An IBAN with the digits after its check digits permuted and new check digits; what isn't valid stays."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    rest = F.substring(found, F.lit(5), F.length(found))
    digits = F.regexp_replace(rest, r"\D", "")

    def checked(new: Column) -> Column:
        country = F.substring(found, 1, 2)
        check = 98 - _account_rest(F.concat(country, F.lit("00"), F.replace(new, F.lit(" "), F.lit(""))))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), new)

    valid = (_account_rest(plain) == 1) & (F.length(digits) >= 6)
    return F.when(valid, _let(_let(permute_digits(key, "account", digits), lambda new: _fill(rest, new)), checked)).otherwise(found)


def _date(key: Column, found: Column) -> Column:
    """A date as another date in its format. A month-first reading of slashes goes before a day-first one.

    Of a day-first date with slashes only the year changes, by whole leap cycles, so that it can't
    turn into one that reads month first. What isn't a date from 1920 to 2039 stays.
    """
    short = found.rlike(r"(?<!\d)\d[/.]")  # a day or month of one digit without a zero before it

    def moved(style: str, short_style: str) -> Column:
        day = F.datediff(F.try_to_timestamp(found, F.lit(short_style)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        pair = feistel(key, F.lit("date"), F.floor(day / DAY_PARTS[1]), day % DAY_PARTS[1], F.lit(DAY_PARTS[0]), F.lit(DAY_PARTS[1]))
        new = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAY_PARTS[1] + p["b"]).cast("int")))
        text = _let(new, lambda d: F.when(short, F.date_format(d, short_style)).otherwise(F.date_format(d, style)))
        return F.when(day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), text)

    year = F.substring(found, -4, 4).try_cast("int") - 1920
    cycle = _let(feistel(key, F.lit("year"), F.floor(year / 20), F.floor(year / 4) % 5, F.lit(6), F.lit(5)), lambda p: p["a"] * 5 + p["b"])
    day_first = F.when(
        F.try_to_timestamp(found, F.lit("d/M/yyyy")).isNotNull() & year.between(0, 119),
        F.concat(F.substring(found, F.lit(1), F.length(found) - 4), (1920 + cycle * 4 + year % 4).cast("string")),
    )
    by_style = F.when(found.contains("-"), moved("yyyy-MM-dd", "yyyy-MM-dd")).when(found.contains("."), moved("dd.MM.yyyy", "d.M.yyyy")).otherwise(
        F.coalesce(moved("MM/dd/yyyy", "M/d/yyyy"), day_first)
    )
    return F.coalesce(by_style, found)


def _address(key: Column, found: Column) -> Column:
    """An IPv4 address as another one; four numbers that aren't an address stay."""
    part = lambda i: F.split(found, r"\.")[i].cast("long")
    valid = (part(0) < 256) & (part(1) < 256) & (part(2) < 256) & (part(3) < 256)
    pair = feistel(key, F.lit("ipv4"), part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536))
    text = lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)
    return F.when(valid, _let(pair, text)).otherwise(found)


def _credential(key: Column, found: Column) -> Column:
    """A credential as a digest of its length (64 characters at most), behind its name or its issuer's mark.

    The digest is of the value alone, so a token gets the same one with and without a name before it.
    """
    name = F.regexp_extract(found, f"^(?:{SECRET_NAME}|{TOKEN_START})", 0)

    def changed(name: Column) -> Column:
        value = F.substring(found, F.length(name) + 1, F.length(found))
        digest = F.substring(_keyed(key, F.lit("text"), value), F.lit(1), F.length(value))
        return F.concat(name, F.when(value.rlike("^[0-9A-F]*[A-F][0-9A-F]*$"), F.upper(digest)).otherwise(digest))

    return _let(name, changed)


def pseudonym(key: Column, found: Column) -> Column:
    """The pseudonym of one value, or the value itself if it fails the check of its kind."""
    digest = lambda: _keyed(key, F.lit("text"), F.lower(found))
    whole = lambda *patterns: found.rlike(f"^(?:{'|'.join(patterns)})$")
    groups = F.regexp_replace(F.substring(digest(), 1, 24), "(.{4})", ":$1")
    return (
        F.when(whole(EMAIL), F.concat(F.lit("user."), F.substring(_keyed(key, F.lit("text"), found), 1, 16), F.lit("@example.com")))
        .when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), F.upper(F.substring(_keyed(key, F.lit("text"), found), 1, 16))))
        .when(whole(ISSUED_TOKEN, HEX_TOKEN, SECRET), _credential(key, found))
        .when(whole(IPV6), F.concat(F.lit("2001:db8"), groups))  # the range kept for examples
        .when(whole(IPV4), _address(key, found))
        .when(whole(DATE), _date(key, found))
        .when(whole(IBAN), _account(key, found))
        .when(whole(PHONE, r"\d{10}"), _number(key, found))
        .when(whole(CARD), _card(key, found))
        .otherwise(_number(key, found))
    )


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """docs with every personal value in `text` replaced by its pseudonym; all other columns stay.

    A NULL text stays NULL. Pass the same key to link values across runs; without one, each call
    draws its own.
    """
    longest = max(map(len, docs.columns))
    name, key_name = "found" + "_" * longest, "key" + "_" * longest  # no columns of docs
    held = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS held(key)", args={"key": key or secrets.token_hex(16)})
    found, gaps = F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), F.split("text", ANY, -1)
    parts = F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col(name), i), F.lit(""))))
    changed = F.transform(found, lambda v: pseudonym(F.col(key_name), v))
    marked = docs.withColumn(key_name, held.scalar()).withColumn(name, F.when(F.col("text").rlike(HINT), changed))
    new = F.when(F.coalesce(F.size(name), F.lit(0)) <= 0, F.col("text")).otherwise(F.array_join(parts, ""))
    return marked.withColumn("text", new).drop(name, key_name)
