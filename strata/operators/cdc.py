"""Ordered replay of row changes onto a keyed replica, as set operations.

The rules are those of applying changes one at a time in log order
(``(lsn_num, pos)``): an insert adds its row when the key is absent and is
rejected otherwise (the existing row wins); an update finds its row by the old
key, does nothing when it is missing, sets only the columns it lists, may move
the row to a new key, and is rejected when that key belongs to another live row;
a delete removes the row by its old key and does nothing when it is missing.

Doing this one change at a time would put every change of a key, or the whole
log, through one task. Instead:

1. Presence of a key only changes at *structural* events (inserts, deletes and
   key moves). A running scan over each key's events tells, for every insert,
   whether the key was live just before it, and splits each key's history into
   *tenures*: from the insert that creates a row to the delete (or move) that
   ends it. The scans are two-level (see ``keyed_scan``): per key and range of
   log positions, then across ranges, so no key's history lands in one task.
2. Whether a key move takes effect depends on the presence of both keys, which
   may depend on earlier moves. Moves are rare, so their outcomes are settled by
   a fixpoint over the keys they touch only; each round is one two-level scan of
   those keys' structural events, and the outcome is unique because every move
   depends only on earlier events.
3. Updates that keep their key join the same scan: each takes the presence and
   the tenure of its key just before it, so no update is paired with any other
   tenure.
4. A moved row keeps its identity: the tenure it starts on the new key points to
   the tenure it ended on the old key. Pointer jumping resolves every tenure to
   the tenure of the insert that created the row.
5. Each column of a live row is the value from the latest event of its identity
   that lists the column: one grouped ``max_by`` per identity, with partial
   aggregation before the shuffle.

The replica a batch starts from is replayed as inserts that precede every
change, so replaying a log in several batches gives the same replica as one
batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keyed_scan import last_before, scan
from strata.sources.workspace import cut_lineage

INSERT, UPDATE, DELETE = "insert", "update", "delete"
# Log positions per scan range: 2^24 bytes of log (a few ten thousand changes).
BUCKET_BITS = 24
DUPLICATE_KEY, MISSING_KEY = "duplicate_key", "missing_key"


@dataclass
class ReplayResult:
    replica: DataFrame          # one row per live key, the key column first
    rejected: DataFrame         # changes whose key belongs to another row: lsn_num, pos, kind, <key>, reason
    keyless: DataFrame          # changes that would leave a row without a key, in the same columns
    moves: DataFrame            # key moves that took effect: lsn_num, pos, old_key, new_key
    removals: DataFrame         # deletes that removed a live row: lsn_num, pos, old_key
    events: DataFrame | None = None    # applied events: key, tenure, seq, _vals, root
    tenures: DataFrame | None = None   # key, start, end (NULL while live)


def _seq(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "e1").alias("e1"), F.col(prefix + "e2").alias("e2"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _events(decoded: DataFrame, columns: dict[str, str], key: str) -> DataFrame:
    """Normalise decoded changes: sequence ``(e1, e2)``, old and new key, values."""
    old = F.col("old_" + key)
    new = (F.when(F.col("kind") == INSERT, F.col(key))
           .when(F.col("kind") == UPDATE, F.when(F.col("has_" + key), F.col(key)).otherwise(old)))
    values = F.struct(*[F.col(c) for c in columns], *[F.col("has_" + c) for c in columns])
    return decoded.select(F.col("lsn_num").alias("e1"), F.col("pos").cast("bigint").alias("e2"), "kind",
                          old.alias("_old"), new.alias("_new"), values.alias("_vals"))


def _initial_events(initial: DataFrame, columns: dict[str, str], key: str) -> DataFrame:
    """Rows of the starting replica as inserts placed before every change."""
    values = F.struct(*[F.col(c) for c in columns], *[F.lit(True).alias("has_" + c) for c in columns])
    return initial.select(F.lit(-1).cast("bigint").alias("e1"), F.col(key).cast("bigint").alias("e2"),
                          F.lit("initial").alias("kind"), F.lit(None).cast("bigint").alias("_old"),
                          F.col(key).cast("bigint").alias("_new"), values.alias("_vals"))


def _settle_moves(structural: DataFrame, moves: DataFrame, bucket_bits: int) -> DataFrame:
    """Outcome of every key move: ``e1, e2, eff`` (takes effect) and ``clash`` (rejected)."""
    linked = _union([moves.select(F.col("_old").alias("key")),
                     moves.select(F.col("_new").alias("key"))]).distinct()
    base = (structural.join(linked, "key", "left_semi")
            .select("key", "e1", "e2", "sets", F.lit(1).alias("ord"), F.lit(None).cast("string").alias("side")))
    probes = _union([moves.select(F.col("_old").alias("key"), "e1", "e2", F.lit("a").alias("side")),
                     moves.select(F.col("_new").alias("key"), "e1", "e2", F.lit("b").alias("side"))]) \
        .select("key", "e1", "e2", F.lit(None).cast("boolean").alias("sets"), F.lit(0).alias("ord"), "side")
    # The rounds re-read these inputs; fix them once.
    moves, base, probes = cut_lineage(moves), cut_lineage(base), cut_lineage(probes)
    # Most moves take effect, so starting from there settles chains of moves in a few rounds. Each
    # round fixes at least the earliest move that is not settled yet, so the rounds end.
    outcome = moves.select("e1", "e2", F.lit(True).alias("eff"), F.lit(False).alias("clash"))
    while True:
        taking = moves.join(outcome.where("eff"), ["e1", "e2"], "left_semi")
        moved = _union([
            taking.select(F.col("_old").alias("key"), "e1", "e2", F.lit(False).alias("sets")),
            taking.select(F.col("_new").alias("key"), "e1", "e2", F.lit(True).alias("sets"))]) \
            .select("key", "e1", "e2", "sets", F.lit(1).alias("ord"), F.lit(None).cast("string").alias("side"))
        rows = _union([base, moved, probes]).withColumn("bucket", _bucket(bucket_bits))
        seen = (last_before(rows, "key", "bucket", ["e1", "e2", "ord"], F.col("sets"), "before")
                .where(F.col("ord") == 0)
                .withColumn("before", F.coalesce("before", F.lit(False))))
        settled = (seen.groupBy("e1", "e2")
                   .agg(F.max(F.when(F.col("side") == "a", F.col("before"))).alias("pa"),
                        F.max(F.when(F.col("side") == "b", F.col("before"))).alias("pb"))
                   .select("e1", "e2", (F.col("pa") & ~F.col("pb")).alias("eff"),
                           (F.col("pa") & F.col("pb")).alias("clash")))
        settled = cut_lineage(settled)
        changed = (settled.join(outcome.withColumnRenamed("eff", "_prev").drop("clash"), ["e1", "e2"])
                   .where(F.col("eff") != F.col("_prev")).limit(1).count())
        outcome = settled
        if not changed:
            return outcome


def _bucket(bits: int) -> Column:
    """Range of log positions a row belongs to (the starting replica is range -1)."""
    return F.shiftright(F.col("e1"), bits)


def _resolve_roots(links: DataFrame) -> DataFrame:
    """``child -> root`` for tenure links, by pointer jumping (log-depth rounds)."""
    while True:
        step = links.join(links.select(F.col("child").alias("parent"), F.col("parent").alias("_up")),
                          "parent", "left")
        links = cut_lineage(step.select("child", F.coalesce("_up", "parent").alias("parent")))
        if step.where(F.col("_up").isNotNull()).limit(1).count() == 0:
            return links


def replay(decoded: DataFrame, columns: dict[str, str], key: str, initial: DataFrame | None = None,
           bucket_bits: int = BUCKET_BITS) -> ReplayResult:
    """Apply decoded changes (see ``decode_row_changes``) in order onto ``initial``
    (or an empty replica). Lineage is cut with reliable checkpoints, so the
    session needs a checkpoint folder. ``bucket_bits`` sets the width of the log
    ranges the per-key scans are split into."""
    ev = _events(decoded, columns, key)
    if initial is not None:
        ev = ev.unionByName(_initial_events(initial, columns, key))
    # Every later step reads the events several times; decode them once.
    ev = cut_lineage(ev, persist=True)
    kind, old, new = F.col("kind"), F.col("_old"), F.col("_new")

    inserts = ev.where(kind.isin(INSERT, "initial") & new.isNotNull())
    deletes = ev.where((kind == DELETE) & old.isNotNull())
    updates = ev.where((kind == UPDATE) & old.isNotNull() & new.isNotNull())
    same_key = updates.where(old == new)
    moves = updates.where(old != new)
    bad_inserts = ev.where((kind == INSERT) & new.isNull())
    null_moves = ev.where((kind == UPDATE) & old.isNotNull() & new.isNull())

    structural = _union([
        inserts.select(F.col("_new").alias("key"), "e1", "e2", F.lit(True).alias("sets")),
        deletes.select(F.col("_old").alias("key"), "e1", "e2", F.lit(False).alias("sets"))])
    outcome = _settle_moves(structural, moves.select("e1", "e2", "_old", "_new"), bucket_bits)
    taking = moves.join(outcome.where("eff").select("e1", "e2"), ["e1", "e2"], "inner")
    clashes = moves.join(outcome.where("clash").select("e1", "e2"), ["e1", "e2"], "inner")

    none_vals = F.lit(None).cast(ev.schema["_vals"].dataType)
    no_set = F.lit(None).cast("boolean")

    def part(df, key_col, t, sets, vals):
        return df.select(F.col(key_col).alias("key"), "e1", "e2", F.lit(t).alias("t") if isinstance(t, str) else t,
                         sets.alias("sets"), vals.alias("_vals"), "kind", F.col("_new").alias("_target"))

    rows = _union([
        part(inserts, "_new", F.when(kind == "initial", "I0").otherwise("I").alias("t"), F.lit(True),
             F.col("_vals")),
        part(deletes, "_old", "D", F.lit(False), none_vals),
        part(taking, "_old", "KO", F.lit(False), none_vals),
        part(taking, "_new", "KI", F.lit(True), F.col("_vals")),
        # Updates that keep their key, and updates that would null the key, ride
        # along in the scans to learn whether their row exists and which it is.
        part(same_key, "_old", "U", no_set, F.col("_vals")),
        part(null_moves, "_old", "N", no_set, none_vals),
    ]).withColumn("bucket", _bucket(bucket_bits))
    t = F.col("t")
    order = ["e1", "e2"]
    rows = last_before(rows, "key", "bucket", order, F.col("sets"), "before")
    rows = (rows.withColumn("before", F.coalesce("before", F.lit(False)))
            .withColumn("starts", t.isin("I0", "KI") | ((t == "I") & ~F.col("before"))))
    rows = scan(rows, "key", "bucket", order, [("tenure", F.when(F.col("starts"), _seq()), "upto"),
                                               ("end", F.when(~F.col("sets"), _seq()), "after")])
    rows = cut_lineage(rows)

    tenures = rows.where("starts").select("key", F.col("tenure").alias("start"), "end")
    links = rows.where(t == "KO").select(_seq().alias("child"), F.col("tenure").alias("parent"))
    roots = _resolve_roots(links)

    applied = rows.where((t == "U") & F.col("before")).select("key", "tenure", _seq().alias("seq"), "_vals")
    refused = rows.where((t == "N") & F.col("before")).select("e1", "e2", "kind", F.col("_target").alias("_new"))
    missing = _union([bad_inserts.select("e1", "e2", "kind", "_new"), refused])
    starts = rows.where("starts").select("key", "tenure", _seq().alias("seq"), "_vals")
    events = (starts.unionByName(applied)
              .join(roots.withColumnRenamed("child", "tenure"), "tenure", "left")
              .withColumn("root", F.coalesce("parent", "tenure")))
    value_cols = [c for c in columns if c != key]
    latest = events.groupBy("root").agg(*[
        F.max_by(F.col("_vals")[c], F.when(F.col("_vals")["has_" + c], F.col("seq"))).alias(c)
        for c in value_cols])
    live = (tenures.where(F.col("end").isNull()).select("key", F.col("start").alias("tenure"))
            .join(roots.withColumnRenamed("child", "tenure"), "tenure", "left")
            .withColumn("root", F.coalesce("parent", "tenure")))
    replica = (live.join(latest, "root", "left")
               .select(F.col("key").cast(columns[key]).alias(key),
                       *[F.col(c).cast(columns[c]).alias(c) for c in value_cols]))

    def rejected_rows(df, key_col, reason):
        return df.select(F.col("e1").alias("lsn_num"), F.col("e2").cast("int").alias("pos"), "kind",
                         F.col(key_col).alias(key), F.lit(reason).alias("reason"))

    dup_inserts = rows.where((t == "I") & F.col("before")).select("e1", "e2", F.lit(INSERT).alias("kind"),
                                                                   F.col("key").alias("_new"))
    rejected = _union([rejected_rows(dup_inserts, "_new", DUPLICATE_KEY),
                       rejected_rows(clashes, "_new", DUPLICATE_KEY)])
    removals = rows.where((t == "D") & F.col("before")).select(
        F.col("e1").alias("lsn_num"), F.col("e2").cast("int").alias("pos"), F.col("key").alias("old_key"))
    moved = taking.select(F.col("e1").alias("lsn_num"), F.col("e2").cast("int").alias("pos"),
                          F.col("_old").alias("old_key"), F.col("_new").alias("new_key"))
    return ReplayResult(replica, rejected, rejected_rows(missing, "_new", MISSING_KEY), moved, removals, events, tenures)


KNOWN = "known_"


def without_obstacles(decoded: DataFrame, columns: dict[str, str], key: str) -> tuple[DataFrame, dict[str, str]]:
    """Decoded changes rewritten so that a replay refuses none of them, and their columns.

    The log was written by a source table in which every change succeeded. To follow it, a row
    in the way of an insert or a key move is deleted first. An update whose row was never seen gets a row with
    unknown values to work on, which changes nothing if the row exists. For every column ``c``
    the result tells in ``known_c`` whether its value is known.
    """
    values = [c for c in columns if c != key]
    old, new = F.col("old_" + key), F.when(F.col("has_" + key), F.col(key)).otherwise(F.col("old_" + key))

    def change(turn: int, kind: str, at: Column, to: Column, carries: bool, when: Column) -> Column:
        """One change in place of the given one; it ``carries`` the listed values or none. Inserts that do are whole rows."""
        fields = [F.lit(turn).alias("turn"), F.lit(kind).alias("kind"), at.cast(columns[key]).alias("old_" + key),
                  to.cast(columns[key]).alias(key), to.isNotNull().alias("has_" + key)]
        for c in values:
            listed = F.col("has_" + c) & F.lit(carries)
            fields += [F.when(listed, F.col(c)).alias(c), listed.alias("has_" + c),
                       (listed | F.lit(carries and kind == INSERT)).alias(KNOWN + c),
                       (listed | F.lit(kind == INSERT)).alias(f"has_{KNOWN}{c}")]
        return F.when(when, F.struct(*fields))

    nothing, is_insert, is_update = F.lit(None), F.col("kind") == INSERT, (F.col("kind") == UPDATE) & new.isNotNull()
    steps = F.array(
        change(0, DELETE, F.col(key), nothing, False, is_insert),
        change(1, INSERT, nothing, F.col(key), True, is_insert),
        change(0, INSERT, nothing, old, False, is_update),
        change(1, DELETE, new, nothing, False, is_update & (new != old)),
        change(2, UPDATE, old, new, True, is_update),
        change(0, DELETE, old, nothing, False, F.col("kind") == DELETE))
    rows = decoded.select("lsn_num", (F.col("pos") * 3).alias("place"), F.inline(F.array_compact(steps)))
    return (rows.withColumn("pos", F.col("place") + F.col("turn")).drop("place", "turn"),
            columns | {KNOWN + c: "boolean" for c in values})


def differences(replica: DataFrame, source: DataFrame, columns: dict[str, str], key: str) -> DataFrame:
    """Keys whose rows in ``replica`` and ``source`` (with ``known_`` columns) are not the same, and the ``problem``:
    ``missing`` from the replica, ``extra`` in it, or ``differs`` in a value that is known."""
    r, s = replica.alias("r"), source.alias("s")
    unlike = reduce(lambda a, b: a | b, [F.col(f"s.{KNOWN}{c}") & ~F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}"))
                                         for c in columns if c != key])
    problem = (F.when(F.col(f"r.{key}").isNull(), "missing").when(F.col(f"s.{key}").isNull(), "extra")
               .when(unlike, "differs"))
    return (r.join(s, F.col(f"r.{key}") == F.col(f"s.{key}"), "full_outer")
            .select(F.coalesce(f"r.{key}", f"s.{key}").alias(key), problem.alias("problem")).where("problem is not null"))


def net_changes(old: DataFrame, new: DataFrame, columns: dict[str, str], key: str) -> DataFrame:
    """What turns replica ``old`` into ``new``: one ``insert``, ``update`` or ``delete`` for each key that is not the same,
    with the values in ``new``."""
    values = [c for c in columns if c != key]
    before = old.select(key, F.struct(*values).alias("before"))
    after = new.select(key, F.struct(*values).alias("after"))
    action = F.when(F.col("before").isNull(), INSERT).when(F.col("after").isNull(), DELETE).otherwise(UPDATE)
    return (before.join(after, key, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
            .select(key, action.alias("action"), *[F.col("after")[c].alias(c) for c in values]))


def versions(result: ReplayResult, columns: dict[str, str], key: str, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Every version of every replica row: the row as it stood after each change that
    touched it, with the log positions from which and until which it was current.

    A row's identity survives key moves, so its versions follow it to the new key.
    Column values are carried forward per identity with a two-level scan (the
    latest change listing each column, up to each version), and a version ends
    at the identity's next change or at the delete that ends its last tenure.
    """
    value_cols = [c for c in columns if c != key]
    ev = (result.events.withColumn("e1", F.col("seq.e1")).withColumn("e2", F.col("seq.e2"))
          .withColumn("bucket", _bucket(bucket_bits)))
    specs = [(f"_c_{c}", F.when(F.col("_vals")["has_" + c], F.struct(F.col("_vals")[c].alias("v"))), "upto")
             for c in value_cols]
    specs.append(("_next", F.col("seq"), "after"))
    scanned = scan(ev, "root", "bucket", ["e1", "e2"], specs)
    ends = result.tenures.select(F.col("start").alias("tenure"), F.col("end").alias("_tenure_end"))
    out = scanned.join(ends, "tenure", "left").withColumn("_to", F.coalesce("_next", "_tenure_end"))
    return out.select(F.col("key").cast(columns[key]).alias(key),
                      *[F.col(f"_c_{c}.v").cast(columns[c]).alias(c) for c in value_cols],
                      F.col("seq.e1").alias("valid_from_lsn"), F.col("seq.e2").cast("int").alias("valid_from_pos"),
                      F.col("_to.e1").alias("valid_to_lsn"), F.col("_to.e2").cast("int").alias("valid_to_pos"),
                      F.col("_to").isNull().alias("is_current"))
