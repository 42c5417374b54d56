"""Personal data: find it, find the words that give it away, and take both out.

Addresses, cards and phone numbers are matched by pattern.  A word can also
reveal whom a text is about, so the corpus decides which ones do: for an entity
``e`` and a word ``t`` found near it, with counts ``n`` of whole documents,

    disclosure = log(N * n(e,t) / (n(e) * n(t))) / log(N / n(e))

is the share of the information about ``e`` that ``t`` carries: 1 when ``t``
occurs only where ``e`` does, 0 when the two are independent.  A word that
discloses enough is taken out of every text that holds it.  All steps are Spark
expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.llm.words import chunked, let, lower_ascii, piece, running, words
from linkscore.session import scratch_path
from linkscore.sources.tables import read_table

# Possessive quantifiers keep the matcher from recursing or backtracking on long
# runs; the look-behinds skip starts inside a run, where no match can begin.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Only whole runs of 16 to 19 digits, so that a text full of numbers has few matches.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character without which the pattern cannot match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"

# Punctuation that may stand around a word.
AROUND = ".,;:!?\"'()[]{}<>*_\u201c\u201d\u201e\u2018\u2019\u00ab\u00bb"
CONTEXT_CHARS = 80
MIN_CONTEXTS = 3
GENERALISE_AT = 0.8
REMOVE_AT = 0.95


def luhn_valid(digits: Column) -> Column:
    """Whether the digits, read from the right with every second one doubled, sum to a multiple of ten."""
    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(F.reverse(digits), i, F.lit(1))) - 48
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + value(i))
    return total % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.length(digits).between(16, 19) & luhn_valid(digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def matched(text: Column, kind: str) -> Column:
    """Valid matches of one kind with their code-point positions, end exclusive."""
    pattern = PATTERNS[kind]

    def place(found: Column) -> Column:
        # Text between matches and the matches themselves add up to positions.
        gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        return let(gaps, lambda gap: let(
            running(F.transform(found, lambda value, i: gap[i] + F.length(value)), F.lit(0), lambda a, b: a + b),
            lambda at: F.filter(F.transform(found, lambda value, i: F.struct(
                F.lit(kind).alias("kind"), (at[i] + gap[i]).alias("start"), at[i + 1].alias("end"), value.alias("value"))),
                lambda span: valid(kind, span["value"]))))

    none = F.array().cast(SPAN)
    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0),
                lambda found: F.when(F.size(found) == 0, none).otherwise(place(found)))
    return F.when(text.contains(NEEDS[kind]), spans).otherwise(none) if kind in NEEDS else spans


def personal_spans(text: Column) -> Column:
    """All pattern matches of ``text``, by kind, then position."""
    return F.concat(*[matched(text, kind) for kind in PATTERNS])


def blank_split(text: Column) -> Column:
    """The parts of ``text`` between single ASCII blanks, also empty ones."""
    return F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " ")


def placed_words(text: Column, kinds: Column) -> Column:
    """Spans of the words of ``text`` whose term is a key of the map ``kinds``."""
    def place(parts: Column) -> Column:
        starts = running(F.transform(parts, lambda word: F.length(word) + 1), F.lit(0), lambda a, b: a + b)
        return let(starts, lambda at: F.filter(F.transform(parts, lambda word, i: F.struct(
            kinds[term(word)].alias("kind"), at[i].alias("start"), (at[i + 1] - 1).alias("end"), word.alias("value"))),
            lambda span: span["kind"].isNotNull()))

    return let(blank_split(text), place)


def nearby_words(chunks: Column, length: Column, span: Column) -> Column:
    """The whole words within ``CONTEXT_CHARS`` of ``span`` in a text of ``length`` characters."""
    # One character more than the window tells whether its outermost word is cut.
    begin = F.greatest(span["start"] - CONTEXT_CHARS - 1, F.lit(0))
    before = blank_split(piece(chunks, begin, span["start"]))
    after = blank_split(piece(chunks, span["end"], span["end"] + CONTEXT_CHARS + 1))
    cut_before = (begin > 0).cast("int")
    cut_after = (length > span["end"] + CONTEXT_CHARS).cast("int")
    # The innermost word may belong to the entity.
    inner = F.concat(let(before, lambda w: F.slice(w, 1 + cut_before, F.greatest(F.size(w) - 1 - cut_before, F.lit(0)))),
                     let(after, lambda w: F.slice(w, 2, F.greatest(F.size(w) - 1 - cut_after, F.lit(0)))))
    return F.filter(inner, lambda word: term(word).rlike(r"^\p{L}{3,}$"))


def term(word: Column) -> Column:
    """The form under which a word is counted: lower case, no punctuation around it."""
    return F.lower(F.btrim(word, F.lit(AROUND)))


def revealing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Word spans that disclose an entity: ``row_key`` and ``terms``, one row per text that has any.

    ``found`` holds ``row_key``, ``spans`` and ``near`` (for each span its
    entity and nearby words).  Words near an entity are candidates; whole texts
    decide how much they disclose, and every occurrence in any text is a span.
    """
    near = (found.where(F.size("near") > 0)
            .select("row_key", F.explode("near").alias("n"))
            .select("n.entity", F.xxhash64("n.words").alias("context"), F.explode("n.words").alias("word"))
            .withColumn("term", term(F.col("word"))))
    together = (near.groupBy("entity", "term").agg(F.countDistinct("context").alias("contexts"))
                .where(F.col("contexts") >= MIN_CONTEXTS))
    present = found.select("row_key", F.explode(F.array_distinct("near.entity")).alias("entity"))
    entities = present.groupBy("entity").agg(F.countDistinct("row_key").alias("n_entity"))
    held = docs.select("row_key", F.explode(F.array_distinct(F.transform(words(F.col("text")), term))).alias("term"))
    # Counted before the join, so one frequent word never meets as many rows in one task.
    corpus = held.groupBy("term").agg(F.count("*").alias("n_term"))
    total = F.lit(found.count())

    def disclosure(n_both: Column) -> Column:
        return F.try_divide(F.log(total * n_both / (F.col("n_entity") * F.col("n_term"))), F.log(total / F.col("n_entity")))

    # Pairs that would disclose too little even if they always met need no count.
    candidates = stored(together.join(entities, "entity").join(corpus, "term")
                        .where(disclosure(F.least("n_entity", "n_term")) >= GENERALISE_AT)
                        .select("entity", "term", "n_entity", "n_term"), "candidates")
    held = stored(held.join(candidates.select("term").distinct(), "term"), "candidate-words")
    disclosed = (held.join(candidates, "term").join(present, ["row_key", "entity"])
                 .groupBy("entity", "term", "n_entity", "n_term").agg(F.countDistinct("row_key").alias("n_both"))
                 .groupBy("term").agg(F.max(disclosure(F.col("n_both"))).alias("disclosure"))
                 .where(F.col("disclosure") >= GENERALISE_AT))
    kind = F.when(F.col("disclosure") >= REMOVE_AT, F.lit("removed")).otherwise(F.lit("term"))
    kinds = (held.distinct().join(disclosed, "term").groupBy("row_key")
             .agg(F.map_from_entries(F.collect_list(F.struct("term", kind))).alias("kinds")))
    return (docs.join(kinds, "row_key").dropDuplicates(["row_key"])
            .select("row_key", placed_words(F.col("text"), F.col("kinds")).alias("terms")))


def stored(table: DataFrame, label: str) -> DataFrame:
    path = scratch_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def with_spans(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``spans`` (patterns) and ``terms`` (revealing words) for every row.

    A null text counts as empty and has no spans.  Equal rows get equal spans.
    The pattern matches are stored once in the session's checkpoint folder,
    because the corpus statistics and the result both read them.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    text = F.struct(chunked(F.col("text")).alias("chunks"), F.length("text").alias("length"))
    near = let(text, lambda whole: F.transform("spans", lambda span: F.struct(
        F.concat_ws(":", span["kind"], lower_ascii(span["value"])).alias("entity"),
        nearby_words(whole["chunks"], whole["length"], span).alias("words"))))
    found = stored(rows.withColumn("spans", personal_spans(F.col("text")))
                   .select("row_key", "doc_id", "spans", near.alias("near")), "personal-data")
    terms = revealing_words(rows, found)
    return (found.drop("near").join(terms, "row_key", "left")
            .withColumn("terms", F.coalesce("terms", F.array().cast(SPAN))))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind; words of kind ``removed`` vanish."""
    def tag(span: Column) -> Column:
        return F.when(span["kind"] == "removed", F.lit("")).otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))

    def joined(chunks: Column, ordered: Column, done: Column) -> Column:
        # ``done`` tells how far the text is written before each span; a span that starts earlier overlaps another.
        parts = F.transform(ordered, lambda s, i: F.when(s["start"] < done[i], F.lit("")).otherwise(
            F.concat(piece(chunks, done[i], s["start"]), tag(s))))
        return F.concat(F.array_join(parts, ""), piece(chunks, F.element_at(done, -1), F.length(text)))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(let(chunked(text), lambda chunks: let(ordered, lambda spans: let(
        running(spans["end"], F.lit(0), lambda a, b: F.greatest(a, b)), lambda done: joined(chunks, spans, done)))))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words masked; null texts stay null."""
    spans = with_spans(docs).dropDuplicates(["row_key"]).select(
        F.col("row_key").alias("masked_key"), F.concat("spans", "terms").alias("masked_spans")).where(F.size("masked_spans") > 0)
    key = F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit("")))
    joined = docs.join(spans.hint("merge"), key == spans["masked_key"], "left")
    text = F.when(spans["masked_spans"].isNull(), docs["text"]).otherwise(masked(docs["text"], spans["masked_spans"]))
    return joined.select(*[text.alias(name) if name == "text" else docs[name] for name in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of personal data and of revealing words in every document."""
    found = with_spans(read_table(spark, tables_dir, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
                        written(F.concat("spans", "terms")).alias("spans"))
