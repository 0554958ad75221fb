"""Find credentials in texts and tell live-looking ones from widely copied examples.

Patterns propose candidates. How many repositories and owners across the whole corpus hold
the same value decides what they are: documentation examples turn up everywhere, while a
real credential stays with its owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

# Kind, pattern, the group that holds the value, and the value's least length. A match that
# is too short still uses up its text.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
    ("mixed", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+", 0, 32),
]
KINDS = [p[0] for p in PATTERNS]
# A value that more owners or more repositories than this have is a widely copied example.
# Long runs of mixed characters are secrets only if they hold all three kinds and are no
# such example.
MAX_OWNERS = 3
MAX_REPOSITORIES = 10
MASK = "[secret]"


def matches(text: Column, pattern: str, group: int) -> Column:
    """For each match: the characters between it and the one before, its length and value."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value")),
        lambda m: F.struct(F.char_length(m["gap"]).alias("gap"), F.char_length(m["match"]).alias("size"), m["value"].alias("value")),
    )
    none = F.array().cast("array<struct<gap: int, size: int, value: string>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull())).otherwise(none)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text; rows equal in both have the same secrets."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"))


def scanned(docs: DataFrame, id_col: str, text_col: str, repository: Column, owner: Column) -> DataFrame:
    """One row per input row: its key, repository, owner and the matches of each kind."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        row_key(id_col, text_col).alias("key"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
        *[matches(text, pattern, group).alias(kind) for kind, pattern, group, _ in PATTERNS],
    )
    return rows.checkpoint()


def find_secrets(rows: DataFrame) -> DataFrame:
    """One row per candidate of the scanned rows: ``key``, ``kind``, ``start`` and ``end``
    (characters, end exclusive), ``n_repositories`` and ``n_owners`` that hold its value, and
    ``live``: held by at most ``MAX_OWNERS`` owners and ``MAX_REPOSITORIES`` repositories. Null
    owners count as one, and so do an owner's null repositories."""
    some = rows.where(" or ".join(f"size({kind}) > 0" for kind in KINDS)).dropDuplicates(["key"])
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(p[3]).alias("least"), F.col(k).alias("found")) for k, p in zip(KINDS, PATTERNS)]))
    spread = some.select("key", "repository", "owner", each.alias("k")).select("key", "repository", "owner", "k.kind", "k.least", F.posexplode("k.found").alias("n", "m"))
    before = W.partitionBy("key", "kind").orderBy("n")
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before)
    value = F.col("m.value")
    mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    found = spread.select(
        "key", "repository", "owner", "kind", (end - F.col("m.size")).alias("start"), end.alias("end"), F.xxhash64(value).alias("value"),
        ((F.char_length(value) >= F.col("least")) & ((F.col("kind") != "mixed") | mixed)).alias("fits"),
    ).where("fits").drop("fits")
    # Added up in steps, so that a value that is everywhere is counted where it was found.
    held = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    held = held.groupBy("value", "owner").agg(F.count("*").alias("n"))
    held = held.groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
    live = (F.col("n_owners") <= MAX_OWNERS) & (F.col("n_repositories") <= MAX_REPOSITORIES)
    return found.drop("repository", "owner").join(held, "value").withColumn("live", live)


def secret_spans(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans`` of every row: structs of ``start``, ``rank`` (place of the kind in
    ``KINDS``), ``kind``, ``end`` and ``live``, by start and rank. Mixed runs appear only if they are live.
    Null and empty texts have none."""
    rows = scanned(docs, id_col, text_col, repository, owner)
    found = find_secrets(rows).where("kind <> 'mixed' or live")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end", "live"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("key").join(spans, "key", "left").select(F.col("key.id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with each live secret in its text replaced by ``MASK``. All rows stay, and
    so do examples that many owners or repositories have."""
    found = find_secrets(scanned(docs, id_col, text_col, repository, owner)).where("live")
    # Overlapping finds become one stretch.
    order = W.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    found = found.withColumn("opens", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    found = found.withColumn("stretch", F.sum("opens").over(order.rowsBetween(W.unboundedPreceding, 0)))
    stretches = found.groupBy("key", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    cuts = stretches.groupBy(F.col("key").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    text, n = F.col(text_col), F.size("_cuts")
    begin = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("_cuts", i - 1)["end"].cast("int"))
    stop = lambda i: F.coalesce(F.get("_cuts", i)["start"].cast("int"), F.char_length(text))
    pieces = F.transform(F.sequence(F.lit(0), n), lambda i: F.substring(text, begin(i) + 1, stop(i) - begin(i)))
    masked = F.when(F.col("_cuts").isNull(), text).otherwise(F.array_join(pieces, MASK))
    joined = docs.withColumn("_key", row_key(id_col, text_col)).join(cuts, "_key", "left")
    return joined.select(*[masked.alias(c) if c == text_col else F.col(c) for c in docs.columns])
