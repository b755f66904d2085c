"""Find personal data in texts.

Patterns propose spans, check digits confirm them (Luhn for payment cards, mod 97 for bank
accounts), and words next to a span raise or lower its score. Kinds that a pattern alone
identifies well enough are always reported; the others need a score of ``LEAST_SCORE``.

All patterns take time in proportion to the text: repeated parts never give back what they
matched, and no run of characters is tried again from its middle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans of kinds that are not always reported need this score.
LEAST_SCORE = 0.5
#: What a word that speaks for or against a span adds to or takes from its score.
WORD_WEIGHT = 0.3
#: Characters before and after a span in which words count.
NEARBY = 40
#: Words that speak against any span.
AGAINST = "example|sample|dummy|version|invoice|order|isbn|serial"
#: Length of the parts in which running totals are gathered.
SUMS_TOGETHER = 200


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_parts(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$")


def _card_number(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def _phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _account_number(value: Column) -> Column:
    """Country and check digits moved to the end, letters read as 10 to 35: the number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def divided(rest: Column, sign: Column) -> Column:
        digit = F.ascii(sign) - 48
        return F.when(digit < 10, rest * 10 + digit).otherwise(rest * 100 + digit - 7) % 97

    return F.aggregate(F.filter(signs, lambda s: s != ""), F.lit(0), divided) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data."""

    name: str
    #: A Java regular expression.
    pattern: str
    #: A text without this string has no span of the kind.
    sign: str
    confirmed: Callable[[Column], Column]
    score: float
    #: Words that speak for the kind, as alternatives of a regular expression.
    words: str
    always: bool = True


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", lambda value: F.lit(True), 0.9, "e-?mail|mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _small_parts, 0.6, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", _card_number, 0.7, "card|credit|debit|visa|mastercard|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _phone_number, 0.6, "phone|tel|telephone|call|mobile|fax"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        "", _account_number, 0.7, "iban|account|bank|transfer", always=False,
    ),
    Kind(
        "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "-", lambda value: F.lit(True), 0.3, "ssn|social security|tax id", always=False,
    ),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)


def running_totals(values: Column) -> Column:
    """The sums of the first one, two, ... of the numbers.

    Spark copies what an aggregate has gathered at every step, so totals are gathered for short
    parts of the array, each starting from the total of the parts before it.
    """

    def parts(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(all_values)), F.lit(SUMS_TOGETHER))
        return F.transform(starts, lambda start: F.slice(all_values, start, SUMS_TOGETHER))

    def within(part: Column, before: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return F.aggregate(part, none, lambda done, value: F.array_append(done, F.coalesce(F.get(done, F.size(done) - 1), before) + value))

    def across(cut: Column) -> Column:
        return _with(F.transform(cut, _total), lambda sums: F.flatten(
            F.transform(cut, lambda part, i: _with(_total(F.slice(sums, 1, i)), lambda before: within(part, before)))
        ))

    return _with(_with(values, parts), across)


def _near(context: Column, words: str) -> Column:
    return F.when(context.rlike(rf"(?i)\b(?:{words})\b"), WORD_WEIGHT).otherwise(0.0)


def _spans(kind: Kind, rank: int, values: Column, gaps: Column) -> Column:
    """Confirmed spans, from what the pattern matched and the texts between."""
    ends = running_totals(F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: (F.length(v) + F.length(g)).cast("long")))
    proposed = F.arrays_zip(
        values.alias("value"), ends.alias("end"), gaps.alias("before"), F.slice(gaps, 2, F.size(values)).alias("after")
    )

    def weighed(span: Column) -> Column:
        context = F.concat(F.right(span["before"], F.lit(NEARBY)), F.lit(" | "), F.left(span["after"], F.lit(NEARBY)))
        score = kind.score + _near(context, kind.words) - _near(context, AGAINST)
        return F.struct(
            (span["end"] - F.length(span["value"])).alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
            F.lit(kind.name).alias("kind"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"), span["value"].alias("value"),
        )

    spans = F.transform(F.filter(proposed, lambda s: s["value"].isNotNull() & kind.confirmed(s["value"])), weighed)
    return spans if kind.always else F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per input row: ``doc_id, spans``, the spans by start and then in the order of ``kinds``.

    A span has ``start`` and ``end`` (characters, the end excluded), ``kind``, ``score`` from 0 to 1
    and ``value``. Spans of one kind never overlap; those of two kinds may. Words count towards a
    score up to the next span of the kind. Null and empty texts have no spans, texts of any length
    are read whole, repeated rows each get their own result, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matched = rows.select("*", *[
        F.when(F.contains("text", F.lit(k.sign)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).alias(k.name) for k in kinds
    ])
    parted = matched.select("doc_id", *[
        F.when(F.size(k.name) > 0, F.struct(F.col(k.name).alias("values"), F.split("text", k.pattern).alias("gaps"))).alias(k.name) for k in kinds
    ])
    found = [
        F.when(F.col(k.name).isNotNull(), _spans(k, i, F.col(k.name)["values"], F.col(k.name)["gaps"])) for i, k in enumerate(kinds)
    ]
    spans = F.array_sort(F.flatten(F.filter(F.array(*found), lambda s: s.isNotNull())))
    return parted.select("doc_id", F.transform(spans, lambda s: s.dropFields("rank")).alias("spans"))
