"""Personal data in texts, and the words that give it away although they hold none themselves.

E-mail and IP addresses, card and phone numbers are found by patterns.  Such an
entity may still be revealed by what stands around it: a name, a title or a
customer number that hardly occurs anywhere else.  Every word between two
entities is counted with both of them.  A word discloses an entity if it
leaves almost no doubt which entity is near, says much more than any word does,
and does so in several different surroundings, so that copies of one text
prove nothing.  Words that leave no doubt are removed, others are generalised.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.llm.storage import saved

# Kinds of personal data in the order in which they are listed.  Each match starts where a plain greedy
# search would start; nothing is tried twice, so long stretches of one kind of character stay cheap.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

TERM = "term"
WORD = r"[\p{L}\p{N}]++(?:['._-][\p{L}\p{N}]++)*+"

# Bits of doubt about the entity that a disclosing word may leave (one bit: every second time it is another
# one or none), and that a removed word may leave.
GENERALISED, REMOVED = 1.0, 0.15

# Bits that a word must tell about the entity beyond what is known without it.
TOLD = 3.0

# Different surroundings that a word must disclose the entity in; uneven shares count for less.
SURROUNDINGS = 3.0

# Places that the copies of a text are dealt to.
PARTS = 32

# Numbers summed up at a time.
_BLOCK = 64


def running_sums(sizes: Column) -> Column:
    """For each number of an array the sum of all up to it, in blocks, so that long arrays aren't copied at every step."""
    def summed(values: Column, before: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<bigint>"),
                           lambda done, x: F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), before) + x)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, x: a + x)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(sizes, b * _BLOCK + 1, _BLOCK))
    ends = summed(F.transform(blocks, total), F.lit(0).cast("bigint"))
    return F.flatten(F.zip_with(blocks, ends, lambda block, end: summed(block, end - total(block))))


def with_matches(rows: DataFrame, name: str, pattern: str, text: str = "text", where: Column | None = None) -> DataFrame:
    """Add all matches of a pattern as ``name``: structs of ``start``, ``end`` (exclusive, in characters) and ``value``."""
    asked = F.lit(True) if where is None else where
    # Steps are columns of their own, so that each is computed once.
    rows = rows.withColumn("__found", F.when(asked, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    rows = rows.withColumn("__sizes", F.when(F.size("__found") > 0, F.zip_with(
        "__found", F.slice(F.split(text, pattern, -1), 1, F.size("__found")), lambda match, gap: (F.length(match) + F.length(gap)).cast("bigint"))))
    spans = F.zip_with("__found", running_sums(F.col("__sizes")), lambda match, end: F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("value")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return rows.withColumn(name, F.when(F.col("__sizes").isNotNull(), spans).otherwise(none)).drop("__found", "__sizes")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _entity(kind: str, value: Column) -> Column:
    """One name for all spellings of an entity."""
    return F.concat(F.lit(f"{kind} "), F.lower(value) if kind in ("email", "ip") else _digits(value))


def with_entities(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``entities``, the personal data that the patterns find, by start and then kind."""
    needed = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    for kind, pattern in PATTERNS.items():
        rows = with_matches(rows, f"__{kind}", pattern, text, needed.get(kind))

    def valid(nth: int, kind: str) -> Column:
        return F.transform(F.filter(f"__{kind}", lambda m: _valid(kind, m.value)), lambda m: F.struct(
            m.start.alias("start"), F.lit(nth).alias("nth"), m.end.alias("end"), F.lit(kind).alias("kind"), _entity(kind, m.value).alias("entity")))

    found = F.concat(*[valid(nth, kind) for nth, kind in enumerate(PATTERNS)])
    return rows.withColumn("entities", F.array_sort(found)).drop(*[f"__{kind}" for kind in PATTERNS])


def _words(text) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def disclosing_terms(rows: DataFrame) -> DataFrame:
    """``term`` and ``doubt``, the bits that it leaves open, of every word that gives an entity away.

    ``rows`` have a ``text`` and its ``entities``.
    """
    held = rows.where(F.size("entities") > 0)
    shared = held.select(F.explode(F.array_distinct("entities.entity")).alias("entity")).groupBy("entity").agg(F.count("*").alias("holders")) \
        .where(F.col("holders") >= SURROUNDINGS)
    n = F.size("entities")
    # Stretches between entities, each with the one before and the one after it.
    stretches = held.select(F.explode(F.transform(F.sequence(F.lit(0), n), lambda i: F.struct(
        F.array_distinct(F.array_compact(F.array(F.get("entities.entity", i - 1), F.get("entities.entity", i)))).alias("near"),
        F.coalesce(F.get("entities.end", i - 1), F.lit(0)).alias("start"),
        F.coalesce(F.get("entities.start", i), F.length("text")).alias("end")))).alias("s"), "text")
    stretches = stretches.where("s.end > s.start").select(
        F.explode("s.near").alias("entity"), F.expr("substring(text, int(s.start) + 1, int(s.end - s.start))").alias("stretch"))
    words = stretches.join(shared, "entity").select("entity", "holders", _words("stretch").alias("words"))
    near = words.select("entity", "holders", F.explode(F.transform("words", lambda w, i: F.struct(
        w.alias("term"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("around")))).alias("w"))
    pairs = near.groupBy("entity", "holders", "w.term", "w.around").agg(F.count("*").alias("n")) \
        .groupBy("entity", "holders", "term").agg(F.sum("n").alias("together"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares")) \
        .where(F.col("together").cast("double") * F.col("together") >= SURROUNDINGS * F.col("squares"))
    pairs = saved(pairs.select("term", "entity", "holders", "together"), "pairs")
    everywhere = rows.select(F.explode(_words("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n")) \
        .join(pairs.select("term").distinct(), "term", "left_semi")
    doubt, known = F.log2(F.col("n") / F.col("together")), F.log2(F.lit(rows.count()) / F.col("holders"))
    # A word between two mentions of an entity counts once with it, so ``together`` is never above ``n``.
    return pairs.join(everywhere, "term") \
        .where((doubt <= GENERALISED) & (known - doubt >= TOLD)).groupBy("term").agg(F.min(doubt).alias("doubt"))


def _replacement(value: Column, doubt: Column) -> Column:
    return (F.when(doubt <= REMOVED, F.lit("")).when(value.rlike("[0-9]"), F.lit("<number>"))
            .when(value.rlike(r"^\p{Lu}"), F.lit("<name>")).otherwise(F.lit("<term>")))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's personal data and disclosing words: ``doc_id``, ``entities``, ``spans`` and the ``sanitised`` text.

    ``spans`` are structs of ``start``, ``nth`` (of the kind), ``end``, ``kind`` and ``replacement``, in that order; places
    count characters from 0, ends are exclusive.  Those of ``entities`` are always among them; disclosing
    words have the kind ``term`` and never overlap them.  In ``sanitised`` every span is replaced, of overlapping ones the first.  A null text counts as
    empty and has no spans.  Every row is returned, repeated and null ids included, and equal texts have equal spans; an empty table gives none.
    Other columns are ignored.
    """
    rows = with_entities(docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text")))
    terms = saved(disclosing_terms(rows), "terms")
    by_text = rows.select(F.sha2("text", 256).alias("digest"), F.explode(F.array_distinct(_words("text"))).alias("term")) \
        .join(terms, "term").groupBy("digest").agg(F.map_from_entries(F.collect_set(F.struct("term", "doubt"))).alias("terms"))
    # Saved, so that Spark knows its size and sends it to the texts while it is small.  Otherwise copies of a
    # frequent text meet it in several places.
    by_text = saved(by_text, "terms-by-text").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rows = rows.withColumns({"digest": F.sha2("text", 256), "part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")})
    rows = rows.join(by_text, ["digest", "part"], "left")
    rows = with_matches(rows, "__words", WORD, where=F.col("terms").isNotNull())
    disclosing = F.filter("__words", lambda w: F.map_contains_key("terms", F.lower(w.value))
                          & ~F.exists("entities", lambda e: (e.start < w.end) & (w.start < e.end)))
    spans = F.concat(
        F.transform("entities", lambda e: F.struct(e.start.alias("start"), e.nth.alias("nth"), e.end.alias("end"), e.kind.alias("kind"),
                                                   F.concat(F.lit("<"), e.kind, F.lit(">")).alias("replacement"))),
        F.transform(disclosing, lambda w: F.struct(w.start.alias("start"), F.lit(len(PATTERNS)).alias("nth"), w.end.alias("end"), F.lit(TERM).alias("kind"),
                                                   _replacement(w.value, F.try_element_at("terms", F.lower(w.value))).alias("replacement"))))
    rows = rows.withColumn("spans", F.array_sort(spans))
    return rows.select("doc_id", "entities", "spans", sanitised_text("text", "spans").alias("sanitised"))


def sanitised_text(text: str, spans: str) -> Column:
    """The text with its sorted spans replaced."""
    def part(first: Column, last: Column) -> Column:
        return F.substring(F.col(text), (first + 1).cast("int"), F.greatest(last - first, F.lit(0)).cast("int"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))
    return F.aggregate(spans, start, lambda so_far, s: F.when(s.start < so_far.at, so_far).otherwise(F.struct(
        s.end.alias("at"), F.concat(so_far.done, part(so_far.at, s.start), s.replacement).alias("done"))),
        lambda so_far: F.concat(so_far.done, part(so_far.at, F.length(text).cast("bigint"))))
