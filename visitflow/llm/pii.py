"""Personal data in texts: fixed forms, and what their contexts reveal.

Emails, IP addresses, payment cards and phone numbers are found by form. They
are also the seeds of a search by context: the one to three words before a
seed are patterns, patterns and the values after them form a graph, and trust flows over
it in rounds. A pattern is as good as the share of its occurrences that
precede trusted values; a value is as good as its patterns. Number-like words
and groups of digits after patterns that end up trusted are personal data as well, whatever their
form.

Everything runs as column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
BLOCK = 256
# A pattern needs this many different trusted values and this share of trusted occurrences.
PATTERN_VALUES = 5
PATTERN_TRUST = 0.6

# Each pattern starts at the first character of a run and never gives back
# characters, so that long runs take linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G{_LOCAL}|{_LOCAL}(?<!{_LOCAL}{{2}})){_LOCAL}*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_IP_VALID = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z"
_CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word with six digits or more.
_IDENTIFIER = r"[0-9A-Za-z@._+/-](?<![0-9A-Za-z@._+/-]{2})(?<=(?=(?:[A-Za-z@._+/-]*+[0-9]){6}).)[0-9A-Za-z@._+/-]*+(?<![./-])"
# Groups of digits, six digits or more, joined by single spaces, hyphens or brackets; no part of a longer word.
_GROUPS = (r"(?<![0-9A-Za-z@._+/-])(?=(?:[\x20()-]*+[0-9]){6})(?:\([0-9]++\)[\x20-]?)?+[0-9]++"
           r"(?:(?:[\x20-]?\([0-9]++\)[\x20-]?|[\x20-])[0-9]++)*+(?![./-]?[0-9A-Za-z@_+/])")
# Up to three words before a value, in a text that is read backwards.
_CONTEXT = r"\A[\"'(]?\s+((?:\S+\s+){0,2}\S+)"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches in order: start, kind, end, value and up to three words before.

    Places are summed up in blocks and then over blocks, which keeps texts
    with very many matches from copying a long array for each of them.
    """
    match = "start:int,kind:int,end:int,value:string,context:string"

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        context = F.lower(F.reverse(F.regexp_extract(F.reverse(part["gap"]), _CONTEXT, 1)))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"),
            context.alias("context")))).alias("found"))

    def add(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda m: F.struct(
            (m["start"] + done["at"]).alias("start"), m["kind"].alias("kind"), (m["end"] + done["at"]).alias("end"),
            m["value"].alias("value"), m["context"].alias("context")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], F.array(moved)).alias("found"))

    def place(parts: Column) -> Column:
        start = lambda kind: F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")), lambda b: F.aggregate(
            F.slice(parts, b * BLOCK + 1, F.lit(BLOCK)), start(f"array<struct<{match}>>"), step))
        return F.aggregate(blocks, start(f"array<array<struct<{match}>>>"), add, lambda done: F.flatten(done["found"]))

    # The text before each match, and after the last one, beside the matches.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    return F.filter(F.transform(F.array(parts), place)[0], lambda m: m["value"].isNotNull())


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = digits.substr(i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def base_matches(text: Column) -> Column:
    """Matches of the four fixed forms, by start and then by kind."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,context:string>>")
    digits = lambda m: F.length(F.regexp_replace(m["value"], "[^0-9]", ""))
    return F.array_sort(F.concat(
        F.when(text.contains("@"), _matches(text, _EMAIL, 0)).otherwise(none),
        F.filter(_matches(text, _IP, 1), lambda m: m["value"].rlike(_IP_VALID)),
        F.filter(_matches(text, _CARD, 2), lambda m: _passes_luhn(m["value"])),
        F.when(text.contains("+"), F.filter(_matches(text, _PHONE, 3), lambda m: digits(m).between(9, 15))).otherwise(none)))


def _patterns(context: Column) -> Column:
    """The last word of a context, the last two and the last three."""
    words = F.split(context, r"\s+")
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, -n, n), " "))


def _phrases(text: Column) -> Column:
    """All runs of one to three words."""
    space = F.lit(" ")

    def runs(words: Column) -> Column:
        # A run past the end of the text is null.
        return F.flatten(F.transform(words, lambda word, i: F.array(
            word, F.concat(word, space, F.get(words, i + 1)), F.concat(word, space, F.get(words, i + 1), space, F.get(words, i + 2)))))

    return F.flatten(F.transform(F.array(F.split(F.lower(text), r"\s+")), runs))


def trusted_patterns(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Runs of one to three words that mostly precede personal data, with the kind they announce.

    ``matches`` holds ``kind`` (null for number-like words of no fixed form),
    ``value`` and ``context``; ``texts`` holds the texts they come from.
    """
    links = (matches.where("context <> ''").withColumn("context", F.explode(_patterns(F.col("context")))).groupBy("context", "value")
             .agg(F.count("*").alias("n"), F.max("kind").alias("kind")))
    # Only what stands before enough different seeds can become patterns.
    known = (links.where("kind is not null").groupBy("context").agg(F.count("*").alias("seeds"), F.mode("kind").alias("announces"))
             .where(F.col("seeds") >= PATTERN_VALUES))
    stored = lambda df: _stored(df, "patterns")
    known = stored(known)
    used = (texts.select(F.explode(_phrases(F.col("text"))).alias("context")).join(known.select("context"), "context")
            .groupBy("context").agg(F.count("*").alias("used")).join(known, "context"))
    links = stored(links.join(used, "context").select("context", "value", "n", "used", "announces", F.col("kind").isNotNull().alias("seed")))
    values = links.groupBy("value").agg(F.max("seed").cast("double").alias("trust"), F.max("seed").alias("seed"))
    for _ in range(ROUNDS):
        patterns = stored(links.drop("seed").join(values, "value").groupBy("context").agg(
            (F.sum(F.col("n") * F.col("trust")) / F.max("used")).alias("worth"), F.first("announces").alias("announces")))
        weighed = links.join(patterns.select("context", "worth"), "context")
        values = weighed.groupBy("value").agg(F.max("seed").alias("seed"), (F.sum(F.col("n") * F.col("worth")) / F.sum("n")).alias("mean")).select(
            "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")).alias("trust"))
    return patterns.where(F.col("worth") >= PATTERN_TRUST).select("context", "announces")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in each whole text: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of ``(start, kind, end)`` in that order, with ``kind`` as
    the position in ``KINDS`` and places counted in characters from 0, the end
    exclusive. ``base`` holds what has one of the fixed forms; ``spans`` adds
    what was found by its context, where it doesn't touch the former.

    A null or empty text has no spans. Repeated rows and null ids are kept as
    they are, other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = _stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", base_matches(F.col("text")).alias("base"),
                                 _matches(F.col("text"), f"{_GROUPS}|{_IDENTIFIER}", -1).alias("words"))
                    .withColumn("words", F.filter("words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))), "matches")

    words = found.select("row", F.explode("words").alias("word"))
    seeds = found.select(F.explode("base").alias("match")).select("match.kind", "match.value", "match.context")
    patterns = trusted_patterns(seeds.union(words.select(F.lit(None).cast("int"), "word.value", "word.context")), texts)
    # Of several patterns before a value the longest names its kind.
    more = (words.select("row", "word.start", "word.end", F.explode(_patterns(F.col("word.context"))).alias("context")).join(patterns, "context")
            .groupBy("row", "start", "end").agg(F.max_by("announces", F.length("context")).alias("kind"))
            .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    plain = F.transform("base", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    return (found.select("row", "doc_id", plain.alias("base")).join(more, "row", "left")
            .select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "more"))).alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(done: Column, span: Column) -> Column:
        more = F.concat(done["text"], text.substr(done["at"] + 1, span["start"] - done["at"]), names[span["kind"]])
        new = span["start"] >= done["at"]
        return F.struct(F.when(new, span["end"]).otherwise(F.greatest(done["at"], span["end"])).alias("at"),
                        F.when(new, more).otherwise(done["text"]).alias("text"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda done: F.concat(done["text"], text.substr(done["at"] + 1, F.length(text))))).otherwise(text)
