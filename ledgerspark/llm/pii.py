"""Personal data replaced by format-preserving pseudonyms, in SQL functions only.

Numbers and dates that pass their checks (Luhn digits of cards, octets of
addresses, calendar dates) go through a keyed Feistel permutation of their own
domain: a card becomes another valid card, a date another date, and the same
value becomes the same pseudonym in every document. Values that fail their
check are ordinary text and stay. Mail addresses and credentials have no fixed
domain; they get keyed pseudonyms of their form.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T

ROUNDS = 12
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
# A credential ends at its closing quote, or at white space when it has none.
QUOTED = "|".join((
    r"\"(?=(?:[^\"\\\r\n]|\\.){8})(?:[^\"\\\r\n]++|\\.)++(?=\")",
    r"'(?=(?:[^'\\\r\n]|\\.){8})(?:[^'\\\r\n]++|\\.)++(?=')",
    r"\\[\"'].{8,}?(?=\\[\"'])",  # quotes that are themselves escaped
))
PLAIN = r"(?:\"(?![^\"\r\n]*\")|'(?![^'\r\n]*')|(?!\\?[\"']))(?=\S{8})\S*[^\s\"'\\]"
# After a colon a bare word may be prose, so it needs a digit or a sign that prose lacks.
ODD = r"(?=\S*[\d_+/=@#$%&*])"
CREDENTIAL = rf"(?<![\p{{L}}\p{{N}}])(?i:password|passwd|token|secret|api[_-]?key)(?:\\?[\"'])?\s{{0,3}}(?:[=:]\s{{0,3}}(?:{QUOTED})|=\s{{0,3}}{PLAIN}|:\s{{0,3}}{ODD}{PLAIN})"
BEFORE_SECRET = r"^([^=:]*[=:]\s*(?:\\?[\x22\x27])?)"
BEARER = r"(?<![\p{L}\p{N}])(?i:bearer) [A-Za-z0-9._~+/-]{16,}=*"
CLOUD_KEY = r"(?<![\p{L}\p{N}])A[KS]IA[A-Z0-9]{16}(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)"
DATE = r"(?<![\p{L}\p{N}./-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\p{L}\p{N}/-]|\.\d)"
PHONE = r"(?<![\p{L}\p{N}-])(?:\d{3} \d{3}|0\d{2} \d{4}) \d{4}(?![\p{L}\p{N}-]| \d)|(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{4}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])\+\d(?:[ .-]?\d){7,13}(?![\p{L}\p{N}])"
SOCIAL = r"(?<![\p{L}\p{N}-])\d{3}-\d\d-\d{4}(?![\p{L}\p{N}-])"
CARD = r"(?<![\p{L}\p{N}.-])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}-]|\.\d)"
FOUND = "|".join((EMAIL, CREDENTIAL, BEARER, CLOUD_KEY, ADDRESS, DATE, SOCIAL, PHONE, CARD))
# Dates are permuted among the 73,049 days of these two centuries, 17 x 4,297.
FIRST_DAY, DAY_FACTORS = "DATE'1900-01-01'", (17, 4297)


def _let(name: str, value: str, body: str) -> str:
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _keyed(key: str, *parts: str) -> str:
    return f"sha2(concat_ws('|', {key}, {', '.join(parts)}), 256)"


def _permuted(key: str, kind: str, a: str, b: str, size_a: str, size_b: str, body: str) -> str:
    """``body`` over the permuted pair ``p.a`` < size_a, ``p.b`` < size_b."""

    def noise(x: str) -> str:
        return f"CAST(conv(substr({_keyed(key, f"'{kind}'", 'i', x)}, 1, 15), 16, 10) AS BIGINT)"

    start = f"named_struct('a', CAST({a} AS BIGINT), 'b', CAST({b} AS BIGINT))"
    step = (
        f"named_struct('a', IF(i % 2 = 1, pmod(s.a + {noise('s.b')}, CAST({size_a} AS BIGINT)), s.a), "
        f"'b', IF(i % 2 = 0, pmod(s.b + {noise('s.a')}, CAST({size_b} AS BIGINT)), s.b))"
    )
    return _let("p", f"aggregate(sequence(1, {ROUNDS}), {start}, (s, i) -> {step})", body)


def _digits(key: str, kind: str, digits: str) -> str:
    """A permutation of the digit strings of one length (2 to 18 digits)."""
    half = "length(d) div 2"
    body = f"concat(lpad(CAST(p.a AS STRING), {half}, '0'), lpad(CAST(p.b AS STRING), length(d) - {half}, '0'))"
    parts = f"substr(d, 1, {half})", f"substr(d, {half} + 1)", f"pow(10, {half})", f"pow(10, length(d) - {half})"
    return _let("d", digits, _permuted(key, kind, *parts, body))


def _refilled(value: str, digits: str) -> str:
    """``value`` with its digits replaced in order by ``digits``."""
    put = (
        "IF(c BETWEEN '0' AND '9', named_struct('out', concat(t.out, substr(w, t.k, 1)), 'k', t.k + 1), "
        "named_struct('out', concat(t.out, c), 'k', t.k))"
    )
    return _let("w", digits, f"aggregate(split({value}, ''), named_struct('out', '', 'k', 1), (t, c) -> {put}, t -> t.out)")


def _luhn(digits: str) -> str:
    x = f"(CAST(substr({digits}, j, 1) AS INT) * (1 + (length({digits}) - j) % 2))"
    return f"aggregate(sequence(1, length({digits})), CAST(0 AS BIGINT), (l, j) -> l + {x} div 10 + {x} % 10)"


def _pseudonym(key: str) -> str:
    """SQL for the replacement of one found value ``m``; the value itself if its check fails.

    ``key`` names the column that holds the key.
    """
    number = "regexp_replace(m, '[^0-9]', '')"
    # The issuer's first digit stays, the middle is permuted and the check digit is made right again.
    middle = _digits(key, "card", "substr(n, 2, length(n) - 2)")
    card = _let("n", number, f"IF({_luhn('n')} % 10 = 0 AND length(replace(n, substr(n, 1, 1), '')) > 0, " + _refilled(
        "m", _let("x", f"concat(substr(n, 1, 1), {middle})", f"concat(x, CAST((10 - {_luhn("concat(x, '0')")} % 10) % 10 AS STRING))")
    ) + ", m)")
    phone = _let("n", number, _refilled("m", f"concat(substr(n, 1, greatest(length(n) - 10, 0)), {_digits(key, 'phone', 'right(n, 10)')})"))
    octets = "transform(split(m, '[.]'), o -> CAST(o AS INT))"
    address = _let("q", octets, "IF(array_max(q) > 255, m, " + _permuted(
        key, "address", "q[0] * 256 + q[1]", "q[2] * 256 + q[3]", "65536", "65536",
        "concat_ws('.', CAST(p.a div 256 AS STRING), CAST(p.a % 256 AS STRING), CAST(p.b div 256 AS STRING), CAST(p.b % 256 AS STRING))",
    ) + ")")

    def date(pattern: str) -> str:
        day = f"datediff(CAST(try_to_timestamp(m, '{pattern}') AS DATE), {FIRST_DAY})"
        a, b = DAY_FACTORS
        moved = f"date_format(date_add({FIRST_DAY}, CAST(p.a * {b} + p.b AS INT)), '{pattern}')"
        inside = f"IF(y BETWEEN 0 AND {a * b - 1}, {_permuted(key, 'date', f'y div {b}', f'y % {b}', str(a), str(b), moved)}, m)"
        return f"coalesce({_let('y', day, inside)}, m)"

    # Day first where that is a date, else month first.
    slashed = f"IF(try_to_timestamp(m, 'dd/MM/yyyy') IS NULL, {date('MM/dd/yyyy')}, {date('dd/MM/yyyy')})"
    # As many characters as the value has, 64 from each hash.
    stream = "array_join(transform(sequence(0, length(v) div 64), i -> sha2(concat(h, i), 256)), '')"
    secret = f"substr({_let('h', _keyed(key, "'secret'", 'v'), stream)}, 1, length(v))"
    credential = _let("b", f"regexp_extract(m, r'{BEFORE_SECRET}', 1)", f"concat(b, {_let('v', 'substr(m, length(b) + 1)', secret)})")
    mail = f"concat('user', substr({_keyed(key, "'mail'", 'lower(m)')}, 1, 12), '@mail.example')"
    bearer = _let("v", "substr(m, 8)", f"concat(left(m, 7), {secret})")
    return f"""CASE
        WHEN lower(m) LIKE 'bearer %' THEN {bearer}
        WHEN m RLIKE '[=:]' THEN {credential}
        WHEN m LIKE '%@%' THEN {mail}
        WHEN m RLIKE '^A[KS]IA' THEN concat(substr(m, 1, 4), upper(substr({_keyed(key, "'secret'", 'm')}, 1, 16)))
        WHEN m RLIKE r'^\\d{{1,3}}(\\.\\d{{1,3}}){{3}}$' THEN {address}
        WHEN m RLIKE r'^\\d{{4}}-\\d\\d-\\d\\d$' THEN {date('yyyy-MM-dd')}
        WHEN m RLIKE r'^\\d\\d/\\d\\d/\\d{{4}}$' THEN {slashed}
        WHEN m RLIKE r'^\\d\\d\\.\\d\\d\\.\\d{{4}}$' THEN {date('dd.MM.yyyy')}
        WHEN m RLIKE r'^\\d{{3}}-\\d\\d-\\d{{4}}$' THEN {_refilled('m', _digits(key, 'social', number))}
        WHEN m LIKE '+%' OR m LIKE '(%' OR length({number}) < 13 THEN {phone}
        ELSE {card} END"""


def run_key() -> str:
    """The key in the environment variable PSEUDONYM_KEY, or a new random one.

    With a random key equal values stay linked within a run, but not between runs,
    and nobody can undo the pseudonyms.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, how many values changed.

    The same ``key`` gives the same pseudonyms in every run; without it they
    cannot be undone. NULL texts stay NULL, texts without personal data stay as
    they are, and an ``n_replaced`` column of ``docs`` is replaced. The key reaches the
    tasks as data and stands in no query plan.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    secret = docs.sparkSession.createDataFrame([(digest,)], "secret string").scalar()
    # All patterns need a digit, an @ or an assignment, which most texts lack.
    some = F.col("text").rlike("[0-9@=:]")
    found = docs.withColumn("_secret", secret).withColumn("_found", F.when(some, F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))))
    new = found.withColumn("_new", F.expr(f"transform(_found, m -> {_pseudonym('_secret')})"))
    joined = F.array_join(F.zip_with(F.split("text", FOUND, -1), "_new", lambda t, m: F.concat(t, F.coalesce(m, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda c: c))
    has = F.size("_found") > 0
    return new.select(
        *[F.when(has, joined).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"],
        F.when(has, changed).otherwise(0).alias("n_replaced"),
    )


def run_pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document's whole text with its personal data replaced."""
    return pseudonymise(T.read(spark, tables_dir, "documents").select("doc_id", "text"), key or run_key())


def recount_characters(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``n_chars`` column, if it has one, set to the present length of ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
