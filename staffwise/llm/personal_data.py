"""Personal data in documents: fixed patterns, and identifiers discovered by their context.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. These are the seeds of
a bootstrapping search: the words around them become lexical patterns, a pattern is trusted by the
share of known identifiers among all values seen in it, and values in trusted patterns become known
in turn. After a few rounds the trusted patterns mark identifiers that no fixed pattern describes.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import stored

LOCAL, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: What each kind looks like. Possessive repeats and the look-behinds keep long words linear.
SHAPES = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Anything that may be an identifier: the shapes above, or a word of six signs with a digit.
WORD = "[A-Za-z0-9._/@-]"
MENTION = f"{SHAPES['phone']}|{SHAPES['card']}|(?<!{LOCAL}){LOCAL}++@{LABEL}++(?:\\.{LABEL}++)++|(?<!{WORD})(?=[A-Za-z._/@-]*+[0-9]){WORD}{{5,}}+(?<=[A-Za-z0-9])"

BLOCK = 256  # matches whose places are added up together
ROUNDS = 3
#: A pattern is trusted with this many known values, if they are this share of its values.
KNOWN, SHARE = 3, 0.7


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's shape is one."""
    count = F.length(_digits(value))
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
        "card": lambda: F.when(count.between(16, 19), _luhn(_digits(value))).otherwise(False),
        "phone": lambda: count.between(8, 15),
    }[kind]()


def _kind(value: Column) -> Column:
    """The kind that a whole mention is of, if any."""
    kind = F.lit(None).cast("string")
    for name, shape in reversed(SHAPES.items()):
        kind = F.when(value.rlike(f"^(?:{shape})$") & _valid(name, value), name).otherwise(kind)
    return kind


def _running(lengths: Column) -> Column:
    """Running totals of an array, the last one included."""
    zero = F.expr("cast(array(0) as array<int>)")
    return F.aggregate(lengths, zero, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def _starts(gaps: Column, matches: Column) -> Column:
    """Where each match starts, in characters, from the text between the matches.

    The lengths are added up in blocks, so that a text with very many matches takes no quadratic time.
    """
    steps = F.zip_with(gaps, matches, lambda g, m: F.struct(F.length(g).alias("gap"), (F.length(g) + F.coalesce(F.length(m), F.lit(0))).alias("both")))
    numbers = F.sequence(F.lit(0), F.floor((F.size(gaps) - 1) / BLOCK).cast("int"))
    # The steps are bound to a name by an array of one, or each block would work them out again.
    blocks = F.transform(F.array(steps), lambda all_steps: F.transform(numbers, lambda b: F.slice(all_steps, b * BLOCK + 1, F.lit(BLOCK))))[0]
    inside = F.transform(blocks, lambda block: F.struct(_running(F.transform(block, lambda s: s["both"])).alias("sums"), block.alias("steps")))
    before = _running(F.transform(inside, lambda b: F.element_at(b["sums"], -1)))
    placed = F.zip_with(inside, before, lambda b, at: F.transform(b["steps"], lambda s, i: at + b["sums"][i] + s["gap"]))
    return F.flatten(F.filter(placed, lambda p: p.isNotNull()))


def _find(df: DataFrame, name: str, shape: str) -> DataFrame:
    """Add the matches of a shape in ``text`` as arrays: ``<name>_match``, ``_gap`` and ``_start``."""
    df = df.withColumns({f"{name}_match": F.regexp_extract_all("text", F.lit(shape), 0), f"{name}_gap": F.split("text", shape, -1)})
    return df.withColumn(f"{name}_start", _starts(F.col(f"{name}_gap"), F.col(f"{name}_match")))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _contexts(before: Column, after: Column) -> Column:
    """Lexical patterns around a value: two words before it, or one on either side."""
    left, right = _words(F.right(before, F.lit(60))), _words(F.left(after, F.lit(60)))
    two = F.when(F.size(left) > 1, F.concat(F.element_at(left, -2), F.lit(" "), F.element_at(left, -1), F.lit(" *")))
    both = F.when((F.size(left) > 0) & (F.size(right) > 0), F.concat(F.element_at(left, -1), F.lit(" * "), right[0]))
    return F.array_compact(F.array(two, both))


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: ``base`` spans of the fixed patterns, and ``mentions`` with their contexts."""
    text = F.coalesce("text", F.lit(""))
    df = docs.select(F.col("doc_id"), text.alias("text"), F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), text), 256).alias("row"))
    spans = []
    for number, kind in enumerate(SHAPES):
        df = _find(df, kind, SHAPES[kind])
        start = F.col(f"{kind}_start")
        found = F.transform(f"{kind}_match", lambda m, i: F.struct(F.lit(number).alias("kind"), start[i].alias("start"), (start[i] + F.length(m)).alias("end"), m.alias("value")))
        spans.append(F.transform(F.filter(found, lambda s: _valid(kind, s["value"])), lambda s: s.dropFields("value")))
    df = _find(df, "any", MENTION)
    start, gap = F.col("any_start"), F.col("any_gap")
    mentions = F.transform(
        "any_match",
        lambda m, i: F.struct(start[i].alias("start"), (start[i] + F.length(m)).alias("end"), m.alias("value"), _contexts(gap[i], gap[i + 1]).alias("patterns")),
    )
    return df.select("doc_id", "row", F.concat(*spans).alias("base"), F.filter(mentions, lambda m: F.size(m["patterns"]) > 0).alias("mentions"))


def _trusted(graph: DataFrame, known: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``trust`` of patterns whose values are mostly known to be of one kind."""
    values = graph.groupBy("pattern").agg(F.count("*").alias("n"))
    hits = graph.join(known, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count("*").alias("hits"))
    trust = F.col("sum") / F.col("n")
    return hits.where(F.col("hits") >= KNOWN).join(values, "pattern").select("pattern", "kind", trust.alias("trust")).where(F.col("trust") >= SHARE)


def discover(scanned: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start`` and ``end`` of mentions that trusted patterns tell to be personal data.

    The graph has a link per pattern and distinct value, so copies of a text add no weight. A seed
    counts fully, and any other value by the patterns it stands in: the chance that not all are wrong.
    """
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    graph = stored(mentions.select("value", F.explode("patterns").alias("pattern")).distinct(), "patterns")
    numbers = F.create_map(*(x for n, kind in enumerate(SHAPES) for x in (F.lit(kind), F.lit(n))))
    seeds = graph.select("value").distinct().select("value", numbers[_kind(F.col("value"))].alias("kind")).where("kind is not null")
    seeds = stored(seeds.withColumn("score", F.lit(1.0)), "seeds")
    known = seeds
    for _ in range(ROUNDS):
        trusted = stored(_trusted(graph, known), "trusted")
        wrong = F.exp(F.sum(F.log(1.001 - F.col("trust"))))
        scores = graph.join(trusted, "pattern").groupBy("value", "kind").agg((1 - F.least(wrong, F.lit(1.0))).alias("score"))
        found = scores.groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"), F.max("score").alias("score"))
        found = stored(found.join(seeds.select("value"), "value", "left_anti"), "found")
        known = seeds.unionByName(found)
    return mentions.join(found, "value").select("row", "kind", "start", "end").distinct()


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, SHAPES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text: ``doc_id``, ``base`` and ``spans``, both as sorted arrays.

    A span has a ``kind`` (the number of its name in ``SHAPES``), ``start`` and ``end``, in
    characters, end exclusive. ``base`` holds what the fixed patterns find; ``spans`` adds discovered
    identifiers that don't overlap with it. A null text counts as empty. Repeated rows repeat, rows
    may lack an id or share one, an empty table gives no rows, and other columns don't matter.
    """
    scanned = stored(_scan(docs), "personal-data")
    extra = discover(scanned).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("extra"))
    apart = F.filter("extra", lambda e: ~F.exists("base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))
    spans = F.sort_array(F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.concat("base", apart)))
    return scanned.select("doc_id", "row", "base").join(extra, "row", "left").select("doc_id", "base", spans.alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed patterns' spans, and all spans as text."""
    counts = [F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long").alias(f"n_{kind}") for n, kind in enumerate(SHAPES)]
    return personal_data(docs).select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
