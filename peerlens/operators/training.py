"""Spark jobs around the autoencoder: split, train, score, encode.

Training uses local SGD with parameter averaging: the training rows are hashed
into a fixed number of shards, which are placed once and kept; every epoch is
one Spark job in which each task sorts its shard anew, trains it for one pass
from the same broadcast weights and Adam moments, and the shards' states are
averaged by row count with a distributed aggregate. Only the model (about 26
thousand parameters and their moments) ever reaches the driver. One shard
reproduces plain mini-batch Adam exactly. The shard count is a setting and
never depends on the cluster, so a seed reproduces a run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerlens.operators import autoencoder as AE

SPLIT_BUCKETS = 1 << 20

# Weights and moments are averaged in blocks of so many values; the losses have a number of their own.
STATE_BLOCK = 4096
LOSSES = -1


@dataclass(frozen=True)
class TrainSettings:
    """Training knobs; the defaults are the reference recipe."""

    max_epochs: int = 100
    batch_size: int = 32
    patience: int = 5
    seed: int = 42
    validation_share: float = 0.2
    shards: int = 4
    adam: AE.AdamSettings = field(default_factory=AE.AdamSettings)

    def tag(self) -> str:
        return (
            f"epochs={self.max_epochs};batch={self.batch_size};patience={self.patience};seed={self.seed};"
            f"val={self.validation_share!r};shards={self.shards};adam={self.adam!r};"
            f"layers={AE.HIDDEN}/{AE.CODE_SIZE};dropout={AE.DROPOUT}"
        )


def is_validation(seed: int = 42, share: float = 0.2, account: Column | None = None) -> Column:
    """Seeded pseudo-random choice of about ``share`` of the accounts, from the account id alone."""
    account = F.col("account_id") if account is None else account
    bucket = F.pmod(F.xxhash64(F.lit(seed), account), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(share * SPLIT_BUCKETS)))


def train_val_split(profile: DataFrame, seed: int = 42, share: float = 0.2, check: bool = True) -> DataFrame:
    """One row per profile account with its side of the split; fails when a side is empty."""
    split = profile.select("account_id").distinct().select("account_id", is_validation(seed, share).alias("is_validation"))
    if check:
        sides = split.agg(F.count_if("is_validation").alias("val"), F.count_if(~F.col("is_validation")).alias("train")).first()
        if not sides["val"] or not sides["train"]:
            raise ValueError(
                f"train/validation split left a side empty (train={sides['train']}, validation={sides['val']}); "
                "the profile has too few accounts to train and validate"
            )
    return split


# ---------------------------------------------------------------------------
# Model as rows.
# ---------------------------------------------------------------------------

MODEL_SCHEMA = T.StructType([
    T.StructField("tensor", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
])


def model_frame(spark: SparkSession, params: list[np.ndarray]) -> DataFrame:
    rows = [(i, [int(s) for s in p.shape], p.ravel().astype(float).tolist()) for i, p in enumerate(params)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def params_from_frame(model: DataFrame) -> list[np.ndarray]:
    rows = sorted(model.collect(), key=lambda r: r["tensor"])
    if not rows:
        raise ValueError("the stored model has no tensors")
    return [np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows]


# ---------------------------------------------------------------------------
# Training.
# ---------------------------------------------------------------------------

def _matrix(col: pa.Array) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1) if n else np.zeros((0, 0))


def training_rows(features: DataFrame, settings: TrainSettings) -> tuple[DataFrame, DataFrame, int]:
    """Split feature rows into (training rows, validation rows, shard count), both with a shard id."""
    tagged = features.select("account_id", "row_no", "features", is_validation(settings.seed, settings.validation_share).alias("is_val"))
    counts = tagged.agg(F.count_if("is_val").alias("val"), F.count_if(~F.col("is_val")).alias("train")).first()
    if not counts["val"] or not counts["train"]:
        raise ValueError(f"train/validation split left a side empty (train={counts['train']}, validation={counts['val']})")
    shards = settings.shards
    shard = F.pmod(F.xxhash64(F.lit(settings.seed + 1), "account_id", "row_no"), F.lit(shards)).cast("int")
    rows = tagged.select("is_val", shard.alias("shard"), "account_id", "row_no", "features")
    return rows.where(~F.col("is_val")), rows.where("is_val"), shards


def _epoch_job(rows: DataFrame, training: bool, packed: np.ndarray, shapes: list[tuple[int, ...]],
               t: int, epoch: int, settings: TrainSettings):
    """One distributed job: validate ``packed`` and, if ``training``, train every shard one epoch from there.

    ``rows`` are placed by shard. Training tasks emit their shard's weights and
    moments (times its row count) in blocks; all tasks emit their loss sums. One aggregate combines everything, so the job
    runs once. Returns (averaged state or None, steps, train loss, val loss).
    """
    spark = rows.sparkSession
    bstate = spark.sparkContext.broadcast(packed)
    seed, batch_size, adam = settings.seed, settings.batch_size, settings.adam
    out_schema = pa.schema([("block", pa.int32()), ("shard", pa.int32()), ("steps", pa.int32()), ("sums", pa.list_(pa.float64()))])
    order = F.xxhash64(F.lit(seed), F.lit(epoch), "account_id", "row_no")
    mixed = (rows if training else rows.where("is_val")).sortWithinPartitions(order, "account_id", "row_no")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = bstate.value
        like = [np.zeros(s) for s in shapes]
        n = sum(a.size for a in like)
        given = AE.unflatten(state[:n], like)
        params, adam_state = given, AE.AdamState(AE.unflatten(state[n : 2 * n], like), AE.unflatten(state[2 * n :], like), t)
        seen, train_loss, steps, val_loss, val_values = 0, 0.0, 0, 0.0, 0
        rng = None
        for b in batches:
            if b.num_rows == 0:
                continue
            x = _matrix(b.column(b.schema.get_field_index("features")))
            is_val = b.column(b.schema.get_field_index("is_val")).to_numpy(zero_copy_only=False).astype(bool)
            if rng is None:
                shard = b.column(b.schema.get_field_index("shard"))[0].as_py()
                rng = np.random.default_rng([seed, epoch, shard])
            if is_val.any():
                _, decoded, _ = AE.forward(given, x[is_val], None)
                val_loss += float(AE.smooth_l1(decoded, x[is_val]).sum())
                val_values += x[is_val].size
            if not is_val.all():
                res = AE.train_shard(params, adam_state, x[~is_val], batch_size, rng, adam)
                params, adam_state = res.params, res.state
                seen, train_loss, steps = seen + res.rows, train_loss + res.weighted_loss, steps + res.steps
        if rng is None:
            return
        blocks, sums = [LOSSES], [np.array([val_loss, float(val_values), train_loss, float(seen)])]
        if seen:
            flat = np.concatenate([AE.flatten(params), AE.flatten(adam_state.m), AE.flatten(adam_state.v)]) * seen
            sums += np.split(flat, range(STATE_BLOCK, flat.size, STATE_BLOCK))
            blocks += range(len(sums) - 1)
        yield pa.RecordBatch.from_pydict(
            {"block": blocks, "shard": [shard] * len(blocks), "steps": [steps] * len(blocks), "sums": sums}, schema=out_schema)

    out = mixed.mapInArrow(run, "block int, shard int, steps int, sums array<double>")
    # Added up in the order of the shards, so that a rerun gives the same weights.
    by_shard = F.transform(F.array_sort(F.collect_list(F.struct("shard", "sums"))), lambda part: part["sums"])
    total = F.aggregate(F.slice("parts", 2, 1 << 30), F.get("parts", F.lit(0)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    found = out.groupBy("block").agg(by_shard.alias("parts"), F.max("steps").alias("steps")).select("block", "steps", total.alias("sums"))
    combined = {row.block: row for row in found.toPandas().itertuples()}
    bstate.unpersist()
    val_loss, val_values, train_loss, seen = combined[LOSSES].sums
    val_loss = float(val_loss / val_values) if val_values else None
    if not training:
        return None, 0, None, val_loss
    flat = np.concatenate([combined[k].sums for k in range(len(combined) - 1)])
    return flat / seen, int(combined[LOSSES].steps), float(train_loss / seen), val_loss


def _loss_job(rows: DataFrame, params: list[np.ndarray]) -> tuple[float, int, int]:
    """Sum of element-wise Smooth L1 losses (dropout off), row count and element count."""
    bparams = rows.sparkSession.sparkContext.broadcast(params)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, elems = 0.0, 0, 0
        for b in batches:
            if b.num_rows == 0:
                continue
            x = _matrix(b.column(b.schema.get_field_index("features")))
            _, out, _ = AE.forward(bparams.value, x, None)
            total += float(AE.smooth_l1(out, x).sum())
            n += x.shape[0]
            elems += x.size
        yield pa.RecordBatch.from_pydict({"loss": [total], "rows": [n], "elems": [elems]})

    schema = "loss double, rows long, elems long"
    r = rows.select("features").mapInArrow(run, schema).agg(
        F.sum("loss").alias("loss"), F.sum("rows").alias("rows"), F.sum("elems").alias("elems")
    ).first()
    bparams.unpersist()
    return float(r["loss"] or 0.0), int(r["rows"] or 0), int(r["elems"] or 0)


@dataclass
class TrainingResult:
    params: list[np.ndarray]
    history: list[tuple[int, float, float]]
    best_epoch: int
    shards: int


def train_autoencoder(train: DataFrame, val: DataFrame, width: int, shards: int,
                      settings: TrainSettings = TrainSettings()) -> TrainingResult:
    """Train with early stopping; returns the best epoch's weights and the per-epoch history.

    ``train`` and ``val`` are shuffled once, into their shards, which stay on
    the executors. They should be stored tables, so that a lost shard is read
    again rather than computed. Each epoch is one job, whatever the size of the
    data: every shard streams its rows through Adam in a new order, starting
    from the same weights, and the results are averaged by row count. The job of
    epoch e also validates the weights of epoch e - 1.
    """
    placed = train.unionByName(val).repartitionById(settings.shards, "shard").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _train_placed(placed, width, shards, settings)
    finally:
        placed.unpersist()


def _train_placed(rows: DataFrame, width: int, shards: int, settings: TrainSettings) -> TrainingResult:
    params = AE.init_params(width, settings.seed)
    shapes = [p.shape for p in params]
    n = sum(p.size for p in params)
    state = np.concatenate([AE.flatten(params), np.zeros(2 * n)])
    t = 0
    best_loss, best_params, best_epoch, waited = math.inf, None, 0, 0
    history: list[tuple[int, float, float]] = []
    previous_train_loss = None
    for epoch in range(1, settings.max_epochs + 2):
        training = epoch <= settings.max_epochs
        new_state, steps, train_loss, val_loss = _epoch_job(
            rows, training, state, shapes, t, epoch, settings
        )
        if epoch > 1:
            done = epoch - 1
            history.append((done, previous_train_loss, val_loss))
            if val_loss < best_loss:
                current = AE.unflatten(state[:n], [np.zeros(s) for s in shapes])
                best_loss, best_params, best_epoch, waited = val_loss, current, done, 0
            else:
                waited += 1
                if waited >= settings.patience:
                    break
        if not training:
            break
        state, t, previous_train_loss = new_state, t + steps, train_loss
    return TrainingResult(best_params, history, best_epoch, shards)


# ---------------------------------------------------------------------------
# Scoring with a trained model.
# ---------------------------------------------------------------------------


def _map_vectors(features: DataFrame, params: list[np.ndarray], fn, out_name: str, out_type: str) -> DataFrame:
    bparams = features.sparkSession.sparkContext.broadcast(params)
    arrow_type = pa.list_(pa.float32() if out_type == "float" else pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows == 0:
                continue
            x = _matrix(b.column(2))
            y = fn(bparams.value, x)
            if out_type == "float":
                y = y.astype(np.float32)
            values = pa.array(y.ravel(), arrow_type.value_type)
            offsets = pa.array(np.arange(0, y.size + 1, y.shape[1] if y.ndim == 2 and y.shape[1] else 1, dtype=np.int32))
            vectors = pa.ListArray.from_arrays(offsets, values) if y.size else pa.array([[]] * b.num_rows, arrow_type)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), vectors], names=["account_id", "row_no", out_name])

    schema = f"account_id long, row_no int, {out_name} array<{out_type}>"
    return features.select("account_id", "row_no", "features").mapInArrow(run, schema)


def encode_rows(features: DataFrame, params: list[np.ndarray]) -> DataFrame:
    """The 32-value code of every feature row, dropout off, as ``array<float>``."""
    return _map_vectors(features, params, AE.encode, "code", "float")


def embed_rows(features: DataFrame, params: list[np.ndarray]) -> DataFrame:
    """Unit-length codes: the code divided by the larger of its norm and 1e-12, as floats."""

    def unit(p, x):
        code = AE.encode(p, x).astype(np.float32).astype(np.float64)
        norm = np.sqrt((code * code).sum(axis=1))
        return code / np.maximum(norm, 1e-12)[:, None]

    return _map_vectors(features, params, unit, "embedding", "float")


def reconstruct_rows(features: DataFrame, params: list[np.ndarray]) -> DataFrame:
    """Decoded vectors of every feature row, dropout off."""
    return _map_vectors(features, params, lambda p, x: AE.forward(p, x, None)[1], "decoded", "double")


def element_losses(features: DataFrame, params: list[np.ndarray]) -> DataFrame:
    """Smooth L1 reconstruction loss of each element of every feature row, dropout off."""
    return _map_vectors(features, params, lambda p, x: AE.smooth_l1(AE.decode(p, x), x), "losses", "double")


def reconstruction_loss(features: DataFrame, params: list[np.ndarray], seed: int = 42, share: float = 0.2) -> DataFrame:
    """Mean element-wise Smooth L1 reconstruction loss per side of the split."""
    spark = features.sparkSession
    out = []
    for name, flag in (("train", False), ("validation", True)):
        side = features.where(is_validation(seed, share) == F.lit(flag))
        loss, rows, elems = _loss_job(side, params)
        out.append((name, rows, loss / elems if elems else None))
    return spark.createDataFrame(out, "split string, rows bigint, loss double")
