"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (address parts, digit counts, the Luhn sum) give
spans that always count.  Looser generators propose further spans with high
recall: obfuscated e-mail addresses, phone numbers without a country code, and
account numbers.  Gradient-boosted trees judge these.  They learn from the strict
spans against look-alikes that are surely harmless (prices, dates, versions),
using the format of the span and the words before it.  A span is taken when its
probability reaches the threshold that keeps the wanted precision on labelled
spans that the trees have not seen.

Everything runs as column expressions and Spark ML.  A document's text is read
once; after that only the spans move.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import with_value
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

# A match starts where a run of its first characters starts, or where the last match ended, and
# repetitions never give characters back.  Both keep the search linear in the text's length.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{2,63}+){1,4}",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])",
}
HARMLESS = r"(?<![0-9.,-])(?:[0-9]{1,3}(?:[.,][0-9]{1,3}){1,2}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2,5})(?![0-9.,-]*[0-9])"
KINDS = [*STRICT, "account"]
# Spans gathered in one array before it is closed.
CHUNK = 200
CONTEXT = ["(?i)(?:phone|tel|call|fax|mobile)", "(?i)(?:mail|contact|write)", "(?i)(?:card|account|iban|bank)",
           "(?i)(?:price|version|page|section|year|total)"]


def find_spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) for the leftmost non-overlapping matches, in code points.

    The pieces between the matches give their places; ``before`` is the end of
    the piece before each.
    """
    pieces = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    kind = "array<struct<start:int,end:int,value:string,before:string>>"

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"),
                        F.substring(x["gap"], -24, 24).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(kind).alias("spans"))
        return with_value(F.aggregate(chunk, start, add), lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["spans"], F.array(s["spans"])).alias("spans")))

    def chunks(found: Column) -> Column:
        # Adding to an array copies it, so spans are gathered in chunks: texts full of numbers stay cheap.
        return F.transform(F.sequence(F.lit(0), F.call_function("div", F.size(found), F.lit(CHUNK)).cast("int")),
                           lambda n: F.slice(found, n * CHUNK + 1, F.lit(CHUNK)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))
    matches = F.filter(pieces, lambda x: x["value"].isNotNull())
    return F.flatten(F.aggregate(with_value(matches, chunks), start, add_chunk, lambda s: s["spans"]))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, place: total + F.coalesce(value(place), F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check of a strict match."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _features() -> Column:
    value = F.col("value")

    def count(pattern: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))

    return F.array(*[x.cast("double") for x in (
        F.length(value), count("[0-9]"), count("[A-Za-z]"), count("[ ()-]"), count("[.]"), count("[,:/]"),
        count("[^0-9]") / F.length(value), *[F.col("before").rlike(words) for words in CONTEXT])])


def _selected(spans: DataFrame, precision: float) -> DataFrame:
    """The proposed spans that the trees accept; none without both kinds of training rows."""
    rows = spans.withColumn("features", _features())
    training = rows.where("role <> 'proposed'").select(
        (F.col("role") == "strict").cast("double").alias("label"), "row", "start", "end", "features",
        (F.pmod(F.xxhash64("row", "start", "kind"), F.lit(4)) == 0).alias("held_out"))
    # A part of a real card or phone number is no harmless number.
    real = spans.where("role = 'strict'").select("row", F.col("start").alias("from"), F.col("end").alias("to"))
    inside = (F.col("d.row") == F.col("r.row")) & (F.col("d.label") == 0) & (F.col("from") < F.col("d.end")) & (
        F.col("d.start") < F.col("to"))
    # Spans of the same form count as one row with a weight, which keeps the training small.
    forms = stage(training.alias("d").join(real.alias("r"), inside, "left_anti").groupBy("label", "held_out", "features").agg(
        F.count(F.lit(1)).cast("double").alias("weight")), "span-forms")
    classes = forms.where("NOT held_out").agg(F.count_distinct("label")).first()[0]
    proposed = rows.where("role = 'proposed'")
    if classes < 2 or proposed.isEmpty():
        return proposed.limit(0).select("row", "kind", "start", "end")
    forms, proposed = (x.withColumn("features", array_to_vector("features")) for x in (forms, proposed))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="weight").fit(forms.where("NOT held_out"))
    # Rounded for both uses, so that a span as likely as the threshold's rows reaches it.
    chance = F.round(vector_to_array("probability")[1], 3)
    judged = model.transform(forms.where("held_out")).select("label", "weight", chance.alias("p"))
    # Calibration: the lowest probability from which on enough unseen spans are personal data.
    levels = judged.groupBy("p").agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n")).orderBy(
        F.desc("p")).collect()
    threshold, good, seen = 1.1, 0.0, 0
    for level in levels:
        good, seen = good + level["good"], seen + level["n"]
        if good >= precision * seen:
            threshold = level["p"]
    return model.transform(proposed).where(chance >= max(threshold, 0.5)).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """(doc_id, strict, spans): personal data in the whole text of every row.

    Both are arrays of (start, place, kind, end), in code points with the end
    exclusive, sorted by start and then by the order of ``KINDS`` (``place``).
    ``strict`` has the checked matches; ``spans`` adds accepted proposals that
    do not overlap them, but may overlap each other.  The trees learn from three
    quarters of all strict and harmless spans and are calibrated on the others.

    NULL and empty texts have no spans.  Every row gives one row, equal rows
    and rows without ``doc_id`` included.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def tagged(found: Column, kind: str, role: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            F.lit(kind).alias("kind"), F.lit(role).alias("role"), s["start"].alias("start"), s["end"].alias("end"),
            s["value"].alias("value"), s["before"].alias("before")))

    def checked(kind: str) -> Column:
        return F.filter(find_spans(text, STRICT[kind]), lambda s: is_valid(kind, s["value"]))

    found = [tagged(checked(kind), kind, "strict") for kind in STRICT]
    found += [tagged(find_spans(text, p), kind, "proposed") for kind, p in PROPOSED.items()]
    found.append(tagged(find_spans(text, HARMLESS), "none", "harmless"))
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*found).alias("found")),
                 "spans")
    spans = rows.select("row", F.explode("found").alias("s")).select("row", "s.*")
    order = F.create_map(*[F.lit(x) for place, kind in enumerate(KINDS) for x in (kind, place)])

    def sortable(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.element_at(order, s["kind"]).alias("place"),
                        s["kind"].alias("kind"), s["end"].alias("end"))

    more = _selected(spans, precision).groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    strict = F.array_sort(F.transform(F.filter("found", lambda s: s["role"] == "strict"), sortable))
    out = rows.join(stage(more, "accepted"), "row", "left").select("doc_id", strict.alias("strict"), "more")
    added = F.filter(F.coalesce("more", F.array().cast("array<struct<start:int,kind:string,end:int>>")), lambda m: ~F.exists(
        "strict", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return out.select("doc_id", "strict", F.array_sort(F.concat("strict", F.transform(added, sortable))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: strict matches by kind, their digest, and all spans."""
    found = find_personal_data(read_input(spark, input_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in STRICT],
                        F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
