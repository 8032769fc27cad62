"""Batch sessionization under the dynamic-gap rule, with window functions.

The rule (see ``gapwise.functions.policy``) reads like a sequential scan:
whether an event opens a session depends on the deadline left by the
previous one, which depends on the session's latch, which is reset when a
session opens.  It nevertheless has an exact closed form over one ordered
window per key:

1. Call a row *hard* if it would open a session even with the latch on:
   it is the key's first row, or its time is past the previous row's time
   plus the previous row's gap-with-latch-on (the short gap after a closing
   type, else the long gap).  Any other boundary can only occur while the
   latch is off, where resetting it changes nothing.
2. So the latch at a row is on exactly when an opening-type row occurs at
   or after the last hard row: compare two running maxima of row numbers.
3. The latch gives the gap and the deadline; a row opens a session when it
   is the first or its time is past the previous row's deadline.
4. The last opening row at or before each row gives the session's start,
   id and position.

All of it is running maxima and ``lag`` over one window spec, so Spark
plans one exchange (by key) and one sort, with stacked Window operators.

Hot keys.  One key may hold a large share of all rows (a kiosk account, a
NAT address).  Its window would land in a single task.  Because every
quantity above is a prefix maximum or a one-row look-back, it can be
computed as a two-level parallel scan: the key's rows are cut into chunks
that are contiguous in the order (ranges of the leading order column);
each chunk is scanned on its own, small per-chunk summaries are scanned per
key to get what each chunk inherits from the ones before it, and these
carries are joined back.  Chunks are only made for keys a sample shows to
be hot, so ordinary keys keep the single-window plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.functions.policy import DEFAULT_POLICY, GapPolicy
from gapwise.session import new_work_dir

_P = "__gw_"
CHUNK = _P + "chunk"
K = _P + "k"          # 1-based row number inside the chunk
PTS = _P + "pts"      # previous row's time inside the chunk
PEV = _P + "pev"      # previous row's event type inside the chunk
HARD_L = _P + "hard_l"
HMAX_L = _P + "hmax_l"
OMAX_L = _P + "omax_l"
OFF = _P + "off"      # rows of the key in earlier chunks
FHARD = _P + "fhard"  # is the chunk's first row hard
H_IN = _P + "h_in"    # last hard row number before the chunk
O_IN = _P + "o_in"    # last opening-type row number before the chunk
PEXP = _P + "pexp"    # deadline of the row just before the chunk
LATCHED = _P + "latched"
EXP = _P + "exp"
OPENS = _P + "opens"
OPEN_L = _P + "open_l"  # last opening row in the chunk so far: struct(rn, ts, base)
LO_IN = _P + "lo_in"    # last opening row before the chunk
BASE = _P + "base"
DUP = _P + "dup"
PLTS = _P + "plts"      # time of the row just before the chunk
VIRTUAL = _P + "virtual"
# A chunk number below every real one: the slot of a carried-in state.
STATE_CHUNK = -(1 << 62)

# Rows a single task sorts and scans quickly; keys below this are never split.
MIN_ROWS_PER_CHUNK = 1_000_000

OUTPUT_COLUMNS = ("session_id", "session_start_ts", "session_expire_at", "seq_in_session",
                  "session_latched", "prev_expire_at", "prev_ts", "prev_session_id")
STATE_COLUMNS = ("session_id", "session_start_ts", "seq_in_session", "session_expire_at",
                 "session_latched", "last_ts", "last_event")


def sessionize(df: DataFrame, key: str, ts: str, event: str,
               order_by: Sequence[str] | None = None,
               id_base: str | Column | None = None,
               policy: GapPolicy = DEFAULT_POLICY,
               dedupe_on: Sequence[str] | None = None,
               chunk_on: str | None = None,
               split_hot_keys: bool = True,
               rows_per_chunk: int | None = None,
               sample_fraction: float = 0.01,
               min_rows_per_chunk: int = MIN_ROWS_PER_CHUNK,
               initial_state: DataFrame | None = None,
               key_sample: DataFrame | None = None) -> DataFrame:
    """Tag every row with its session under ``policy``.

    Parameters
    ----------
    key, ts, event:
        Columns holding the session key, the event time (epoch ms, BIGINT)
        and the event type.  Rows must have all three non-null.
    order_by:
        The order in which a key's rows are taken (default: ``[ts]``).  It
        must be total up to the copies named by ``dedupe_on``.  Arrival
        order replays use an arrival column here; the rule is exact for any
        order.
    id_base:
        Column (or name) whose value on a session's opening row names the
        session: ``<base>_<start ts>``, with a null base written ``null``.
        Defaults to the key.
    dedupe_on:
        Columns identifying one record.  Rows of a key equal in these are
        copies of one record (they must be adjacent in the order, as exact
        copies are); only one is kept.  Done inside the window's sort, so it
        costs no shuffle.
    chunk_on:
        Numeric column, non-decreasing along ``order_by``, along which hot
        keys may be cut into chunks.  Defaults to the leading order column
        when it is numeric or a timestamp; otherwise hot keys are not cut.
    split_hot_keys, rows_per_chunk, sample_fraction, key_sample:
        Hot-key handling.  A key is hot when a ``sample_fraction`` sample
        estimates more than ``rows_per_chunk`` rows for it.  By default
        ``rows_per_chunk`` is a quarter of an even share of the rows per
        shuffle partition, and at least ``min_rows_per_chunk`` (a key one
        task sorts quickly is not worth splitting).  ``key_sample`` may give
        that sample ready-made (with the key and ``chunk_on`` columns), for
        example decoded from a sample of the raw input, so that finding hot
        keys does not evaluate the whole input twice.

    initial_state:
        Optional per-key state left by an earlier run (see ``session_state``):
        each key's rows continue its stored session.  Incremental runs over
        consecutive slices of a key's order then add up to one full run.

    Returns the input columns plus ``session_id``, ``session_start_ts``,
    ``session_expire_at``, ``seq_in_session``, and per row
    ``session_latched`` (a check-in-like event has occurred in the session
    so far), ``prev_expire_at``, ``prev_ts`` and ``prev_session_id`` (the
    deadline, time and session of the key's previous row, null on its first).
    """
    order_by = list(order_by) if order_by else [ts]
    if id_base is not None:
        df = df.withColumn(BASE, F.coalesce(_as_column(id_base).cast("string"), F.lit("null")))

    if chunk_on is None and split_hot_keys:
        lead = df.schema[order_by[0]].dataType
        if isinstance(lead, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            chunk_on = order_by[0]
        elif isinstance(lead, (T.TimestampType, T.TimestampNTZType)):
            chunk_on = _P + "chunk_on"
            df = df.withColumn(chunk_on, F.unix_micros(F.col(order_by[0]).cast("timestamp")))

    hot = None
    if split_hot_keys and chunk_on is not None:
        if key_sample is None:
            key_sample = df.sample(fraction=sample_fraction, seed=7)
        elif chunk_on not in key_sample.columns:
            key_sample = key_sample.withColumn(chunk_on, F.unix_micros(F.col(order_by[0]).cast("timestamp")))
        hot = _hot_key_chunks(key_sample, key, chunk_on, rows_per_chunk, sample_fraction, min_rows_per_chunk,
                              df.schema[key].dataType)

    ctx = _Ctx(key, ts, event, order_by, policy, dedupe_on, id_base is not None)
    if hot is None:
        rows = df.withColumn(CHUNK, F.lit(0).cast("long"))
        out = _single_window(rows, ctx) if initial_state is None else _chunked(rows, ctx, initial_state)
    else:
        # Hot keys' rows get their chunk numbers, other keys chunk 0.
        hot_flag = _P + "hot"
        rows = (df.join(F.broadcast(hot), on=key, how="left")
                  .withColumn(hot_flag, F.col(_P + "width").isNotNull())
                  .withColumn(CHUNK, F.when(F.col(hot_flag), F.floor(
                      (F.col(chunk_on) - F.col(_P + "c0")) / F.col(_P + "width"))).otherwise(F.lit(0)).cast("long"))
                  .drop(_P + "c0", _P + "width"))
        rows = _written_once(rows, hot_flag).repartition(key, CHUNK)
        if initial_state is None:
            cold, warm = rows.filter(~F.col(hot_flag)), rows.filter(F.col(hot_flag))
            out = _single_window(cold, ctx).unionByName(_chunked(warm, ctx))
        else:
            out = _chunked(rows, ctx, initial_state)
    drop = [c for c in out.columns if c.startswith(_P)]
    return out.drop(*drop)


def _written_once(rows: DataFrame, flag: str) -> DataFrame:
    """``rows`` read back from a work folder, parted by ``flag``.

    The chunk tables need the rows several times.  Filters and column pruning differ each time, so Spark shares no
    exchange among them and would compute the input anew for each.
    """
    path = f"{new_work_dir(rows.sparkSession, 'hot-keys')}/rows"
    rows.write.partitionBy(flag).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


class _Ctx:
    def __init__(self, key, ts, event, order_by, policy, dedupe_on, has_base):
        self.key, self.ts, self.event = key, ts, event
        # Without an id base the key names the session (written 'null' if null).
        self.base = F.col(BASE) if has_base else F.coalesce(F.col(key).cast("string"), F.lit("null"))
        self.order_by = order_by
        self.policy = policy
        self.dedupe_on = list(dedupe_on) if dedupe_on else []
        self.w = Window.partitionBy(key, CHUNK).orderBy(*order_by)
        self.run = self.w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.wc = Window.partitionBy(key).orderBy(CHUNK)
        self.run_c = self.wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.before_c = self.wc.rowsBetween(Window.unboundedPreceding, -1)


def _dedupe(df: DataFrame, c: _Ctx) -> DataFrame:
    if not c.dedupe_on:
        return df
    same = F.lit(True)
    for name in c.dedupe_on:
        same = same & F.lag(F.col(name)).over(c.w).eqNullSafe(F.col(name))
    return df.withColumn(DUP, same).filter(~F.col(DUP)).drop(DUP)


def _pass1(df: DataFrame, c: _Ctx) -> DataFrame:
    """Per-chunk row numbers, look-backs and running maxima that need no carry."""
    p, ts, ev = c.policy, F.col(c.ts), F.col(c.event)
    df = (_dedupe(df, c)
          .withColumn(K, F.row_number().over(c.w))
          .withColumn(PTS, F.lag(ts).over(c.w))
          .withColumn(PEV, F.lag(ev).over(c.w)))
    df = df.withColumn(HARD_L, (F.col(K) > 1) & ((ts - F.col(PTS)) > p.gap_if_latched(F.col(PEV))))
    return (df.withColumn(HMAX_L, F.max(F.when(F.col(HARD_L), F.col(K))).over(c.run))
              .withColumn(OMAX_L, F.max(F.when(p.is_opening(ev), F.col(K))).over(c.run)))


def _pass2(df: DataFrame, c: _Ctx) -> DataFrame:
    """Latch, deadline and opening rows, given the chunk's carries."""
    p, ts, ev = c.policy, F.col(c.ts), F.col(c.event)
    local_h = F.greatest(F.col(HMAX_L), F.when(F.col(FHARD), F.lit(1)))
    hmax = F.greatest(F.col(H_IN), F.col(OFF) + local_h)
    omax = F.greatest(F.col(O_IN), F.col(OFF) + F.col(OMAX_L))
    df = df.withColumn(LATCHED, F.coalesce(omax, F.lit(-1)) >= hmax)
    df = df.withColumn(EXP, ts + p.gap(ev, F.col(LATCHED)))
    prev_exp = F.when(F.col(K) == 1, F.col(PEXP)).otherwise(F.lag(F.col(EXP)).over(c.w))
    df = df.withColumn("prev_expire_at", prev_exp)
    df = df.withColumn(OPENS, F.col("prev_expire_at").isNull() | (ts > F.col("prev_expire_at")))
    opener = F.struct((F.col(OFF) + F.col(K)).alias("rn"), ts.alias("ts"),
                      F.concat(c.base, F.lit("_"), ts.cast("string")).alias("id"))
    df = df.withColumn(OPEN_L, F.max(F.when(F.col(OPENS), opener)).over(c.run))
    return df.withColumn(_P + "prev_open", F.lag(F.col(OPEN_L)).over(c.w))


def _finish(df: DataFrame, c: _Ctx) -> DataFrame:
    o = F.coalesce(F.col(OPEN_L), F.col(LO_IN))
    prev_open = F.coalesce(F.col(_P + "prev_open"), F.col(LO_IN))
    return (df.withColumn("session_id", o["id"])
              .withColumn("session_start_ts", o["ts"])
              .withColumn("session_expire_at", F.col(EXP))
              .withColumn("seq_in_session", (F.col(OFF) + F.col(K) - o["rn"] + 1).cast("long"))
              .withColumn("session_latched", F.col(LATCHED))
              .withColumn("prev_ts", F.when(F.col(K) == 1, F.col(PLTS)).otherwise(F.col(PTS)))
              .withColumn("prev_session_id", prev_open["id"]))


def _single_window(df: DataFrame, c: _Ctx) -> DataFrame:
    """One window per key: every row's carry is empty."""
    df = _pass1(df, c)
    df = (df.withColumn(OFF, F.lit(0).cast("long"))
            .withColumn(FHARD, F.lit(True))
            .withColumn(H_IN, F.lit(None).cast("long"))
            .withColumn(O_IN, F.lit(None).cast("long"))
            .withColumn(PEXP, F.lit(None).cast("long"))
            .withColumn(PLTS, F.lit(None).cast("long")))
    df = _pass2(df, c)
    opener_t = df.schema[OPEN_L].dataType
    return _finish(df.withColumn(LO_IN, F.lit(None).cast(opener_t)), c)


def _chunked(df: DataFrame, c: _Ctx, state: DataFrame | None = None) -> DataFrame:
    """Two-level scan: per-chunk windows plus per-key carries over chunk summaries.

    A carried-in ``state`` enters as a virtual chunk before the key's first
    real one, holding the last row's time, type, latch and deadline and the
    open session's opener.
    """
    p, key = c.policy, c.key
    rows1 = _pass1(df, c)

    # Chunk summaries.  The rows are already hash-partitioned by (key, chunk)
    # for the window, so this aggregate needs no further exchange.
    s1 = rows1.groupBy(key, CHUNK).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col(K) == 1, F.col(c.ts))).alias("fts"),
        F.max_by(F.col(c.ts), F.col(K)).alias("lts"),
        F.max_by(F.col(c.event), F.col(K)).alias("lev"),
        F.max(F.when(F.col(HARD_L), F.col(K))).alias("lhard"),
        F.max(F.when(p.is_opening(F.col(c.event)), F.col(K))).alias("lop"))
    opener_t = T.StructType([T.StructField("rn", T.LongType()), T.StructField("ts", T.LongType()),
                             T.StructField("id", T.StringType())])
    s1 = (s1.withColumn(VIRTUAL, F.lit(False)).withColumn("v_o", F.lit(None).cast("long"))
            .withColumn("v_exp", F.lit(None).cast("long")).withColumn("v_open", F.lit(None).cast(opener_t)))
    if state is not None:
        # Row number 0 stands for the stored session's rows: a hard row there
        # and, when latched, an opening-type row there too.
        v = state.select(
            F.col(key), F.lit(STATE_CHUNK).cast("long").alias(CHUNK), F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("long").alias("fts"), F.col("last_ts").cast("long").alias("lts"),
            F.col("last_event").alias("lev"), F.lit(None).cast("int").alias("lhard"),
            F.lit(None).cast("int").alias("lop"), F.lit(True).alias(VIRTUAL),
            F.when(F.col("session_latched"), F.lit(0)).cast("long").alias("v_o"),
            F.col("session_expire_at").cast("long").alias("v_exp"),
            F.struct((1 - F.col("seq_in_session")).cast("long").alias("rn"),
                     F.col("session_start_ts").cast("long").alias("ts"),
                     F.col("session_id").alias("id")).alias("v_open"))
        s1 = s1.unionByName(v)
    s1 = (s1.withColumn(OFF, F.coalesce(F.sum("n").over(c.before_c), F.lit(0)).cast("long"))
            .withColumn(PLTS, F.lag("lts").over(c.wc))
            .withColumn("plev", F.lag("lev").over(c.wc)))
    s1 = s1.withColumn(FHARD, F.col(PLTS).isNull()
                       | ((F.col("fts") - F.col(PLTS)) > p.gap_if_latched(F.col("plev"))))
    chunk_h = F.when(F.col(VIRTUAL), F.lit(0)).otherwise(
        F.greatest(F.when(F.col(FHARD), F.col(OFF) + 1), F.col(OFF) + F.col("lhard")))
    chunk_o = F.when(F.col(VIRTUAL), F.col("v_o")).otherwise(F.col(OFF) + F.col("lop"))
    s1 = (s1.withColumn("h_end", F.max(chunk_h).over(c.run_c))
            .withColumn("o_end", F.max(chunk_o).over(c.run_c)))
    s1 = (s1.withColumn(H_IN, F.lag("h_end").over(c.wc))
            .withColumn(O_IN, F.lag("o_end").over(c.wc))
            .withColumn("lexp", F.when(F.col(VIRTUAL), F.col("v_exp")).otherwise(
                F.col("lts") + p.gap(F.col("lev"), F.coalesce(F.col("o_end"), F.lit(-1)) >= F.col("h_end")))))
    carries1 = (s1.withColumn(PEXP, F.lag("lexp").over(c.wc)).filter(~F.col(VIRTUAL))
                  .select(key, CHUNK, OFF, FHARD, H_IN, O_IN, PEXP, PLTS))

    rows2 = _pass2(rows1.join(carries1, on=[key, CHUNK], how="inner"), c)

    s2 = rows2.groupBy(key, CHUNK).agg(F.max(F.col(OPEN_L)).alias("lopen"))
    if state is not None:
        s2 = s2.unionByName(s1.filter(F.col(VIRTUAL)).select(key, CHUNK, F.col("v_open").alias("lopen")))
    s2 = s2.withColumn("lo_end", F.max("lopen").over(c.run_c))
    carries2 = s2.withColumn(LO_IN, F.lag("lo_end").over(c.wc)).select(key, CHUNK, LO_IN)
    return _finish(rows2.join(carries2, on=[key, CHUNK], how="inner"), c)


def session_state(sessions: DataFrame, key: str, order_by: Sequence[str], event: str,
                  ts: str, previous: DataFrame | None = None) -> DataFrame:
    """Per-key state after ``sessions`` (output of ``sessionize``): its last row's session.

    Keys of ``previous`` that have no rows here keep their earlier state.
    One aggregate with map-side combining; no key's rows are gathered.
    """
    order = F.struct(*[F.col(x) for x in order_by])
    last = F.struct(F.col("session_id"), F.col("session_start_ts"), F.col("seq_in_session"),
                    F.col("session_expire_at"), F.col("session_latched"),
                    F.col(ts).alias("last_ts"), F.col(event).alias("last_event"))
    new = sessions.groupBy(key).agg(F.max_by(last, order).alias("s")).select(key, "s.*")
    if previous is None:
        return new
    kept = previous.join(new.select(key), on=key, how="left_anti")
    return new.unionByName(kept.select(key, *STATE_COLUMNS))


def _hot_key_chunks(sampled: DataFrame, key: str, chunk_on: str, rows_per_chunk: int | None,
                    sample_fraction: float, min_rows_per_chunk: int, key_type) -> DataFrame | None:
    """Find hot keys from a sample and give each a chunk origin and width.

    Returns a small DataFrame ``(key, c0, width)`` or None when no key is
    hot.  Its size is bounded: a hot key holds more than ``rows_per_chunk``
    rows, so there are at most ``rows / rows_per_chunk`` of them, which the
    default setting keeps to four per shuffle partition.
    """
    spark = sampled.sparkSession
    sample = sampled.select(key, chunk_on).persist()
    try:
        total_est = sample.count() / sample_fraction
        if rows_per_chunk is None:
            parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
            rows_per_chunk = max(min_rows_per_chunk, int(total_est / (4 * max(parts, 1))))
        limit = max(1, int(total_est / rows_per_chunk) + 1)
        threshold = rows_per_chunk * sample_fraction
        stats = (sample.groupBy(key)
                 .agg(F.count(F.lit(1)).alias("n"), F.min(chunk_on).alias("lo"), F.max(chunk_on).alias("hi"))
                 .filter(F.col("n") > threshold)
                 .orderBy(F.col("n").desc())
                 .limit(limit)
                 .collect())
    finally:
        sample.unpersist()
    rows = []
    for r in stats:
        est = r["n"] / sample_fraction
        chunks = max(1, math.ceil(est / rows_per_chunk))
        span = int(r["hi"]) - int(r["lo"]) + 1
        width = max(1, math.ceil(span / chunks))
        if chunks > 1:
            rows.append((r[key], int(r["lo"]), width))
    if not rows:
        return None
    schema = T.StructType([T.StructField(key, key_type, False),
                           T.StructField(_P + "c0", T.LongType(), False),
                           T.StructField(_P + "width", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)
