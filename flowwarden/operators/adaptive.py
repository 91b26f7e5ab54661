"""Adaptive per-sensor decision thresholds, adjusted by feedback towards a target false-positive rate.

Each step depends on the previous one, but a high-volume sensor must not be processed by one task.
Its history is therefore split into segments that run in parallel from a speculative start state.
A segment is rerun whenever its predecessor's end state differs from its start state, until no start
state changes. This fixed point equals the sequential result. Convergence is fast because the
controller uses a sliding window of outcomes and is often clamped to its bounds. If feedback is so
regular that the start state keeps affecting the result, each additional pass resolves longer chains
of segments within a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.feedback import ARRIVAL_ORDER
from flowwarden.operators.ordered import with_running_values
from flowwarden.runtime import materialize, materialize_and_count

SEGMENT_ROWS = 10_000
STATE_TYPE = "struct<level: int, recent: array<int>>"

_RUN_TYPE = f"struct<end: {STATE_TYPE}, flags: array<boolean>, levels: array<int>>"
_SEGMENT_KEYS = ["sensor_id", "segment"]
_CHAIN_GROWTH = 4
_ATTACK, _PASSED, _FALSE_ALARM, _NOTHING = range(4)


def _occupancy_mask(lists: pa.ListArray, width: int) -> np.ndarray:
    """Return a mask of the non-padding cells when each list is padded to a row of ``width`` values."""
    return np.arange(width) < lists.value_lengths().to_numpy()[:, None]


def _matrix_to_lists(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, mask.sum(axis=1).cumsum()), matrix[mask]
    )


@dataclass(frozen=True)
class ThresholdController:
    """Feedback controller for the threshold. Levels are thresholds in integer hundredths, so updates are exact."""

    start_level: int = 50
    min_level: int = 20
    max_level: int = 80
    target_fpr: float = 0.02
    window: int = 200
    warm_up: int = 20

    def advance(self, starts: pa.StructArray, steps: pa.ListArray) -> pa.StructArray:
        """Compute each segment's ``end`` state, ``flags`` and new ``levels``, batching segments of similar length."""
        size_buckets = np.frexp(steps.value_lengths().to_numpy())[1] // 2
        groups = [
            np.flatnonzero(size_buckets == bucket) for bucket in np.unique(size_buckets)
        ]
        runs = pa.concat_arrays(
            [
                self._in_lockstep(starts.take(group), steps.take(group))
                for group in groups
            ]
        )
        return runs.take(np.concatenate(groups).argsort())

    def _in_lockstep(
        self, starts: pa.StructArray, steps: pa.ListArray
    ) -> pa.StructArray:
        """Run segments as a vectorised batch. Each matrix row holds a segment's initial window, then its outcomes."""
        window = self.window
        lengths = steps.value_lengths().to_numpy()
        is_step = _occupancy_mask(steps, lengths.max())
        outcomes = steps.flatten()
        codes = np.full((len(steps), window + lengths.max()), _NOTHING, np.int32)
        codes[:, :window][_occupancy_mask(starts.field("recent"), window)[:, ::-1]] = (
            starts.field("recent").flatten()
        )
        codes[:, window:][is_step] = np.where(
            outcomes.field("is_attack"), _ATTACK, _PASSED
        )
        flag_cutoffs = np.zeros(is_step.shape, np.int32)
        flag_cutoffs[is_step] = np.searchsorted(
            np.arange(101) / 100, outcomes.field("attack_prob"), "right"
        )

        # The benign count in each window is independent of the level, so the false-positive counts that
        # trigger an adjustment can be precomputed.
        rates = np.arange(window + 1) / np.maximum(np.arange(window + 1), 1)[:, None]
        n_seen, n_benign = (
            self._in_window(mask)
            for mask in (codes != _NOTHING, codes % _NOTHING != _ATTACK)
        )
        can_adjust = is_step & (n_seen >= self.warm_up)
        fp_upper = np.where(
            can_adjust,
            (rates <= self.target_fpr).sum(axis=1, dtype=np.int32)[n_benign],
            window + 1,
        )
        fp_lower = np.where(
            can_adjust,
            (rates < self.target_fpr / 2).sum(axis=1, dtype=np.int32)[n_benign],
            0,
        )

        fp_flags = (codes == _FALSE_ALARM).T.astype(np.int32, order="C")
        levels = np.empty(is_step.T.shape, np.int32)
        level = starts.field("level").to_numpy().astype(np.int32)
        fp_count = fp_flags.sum(axis=0, dtype=np.int32)
        fp_cutoffs = flag_cutoffs * (codes[:, window:] == _PASSED)
        for step, (cutoff, upper, lower) in enumerate(
            zip(fp_cutoffs.T, fp_upper.T, fp_lower.T)
        ):
            fp_flags[window + step] = level < cutoff
            fp_count += fp_flags[window + step] - fp_flags[step]
            level += (fp_count >= upper) & (level < self.max_level)
            level -= (fp_count < lower) & (level > self.min_level)
            levels[step] = level

        codes[fp_flags.T > 0] = _FALSE_ALARM
        recent = _matrix_to_lists(
            codes, (codes != _NOTHING) & (np.arange(codes.shape[1]) >= lengths[:, None])
        )
        flags = np.vstack([starts.field("level"), levels[:-1]]).T < flag_cutoffs
        end = pa.StructArray.from_arrays([level, recent], ["level", "recent"])
        return pa.StructArray.from_arrays(
            [
                end,
                _matrix_to_lists(flags, is_step),
                _matrix_to_lists(levels.T, is_step),
            ],
            ["end", "flags", "levels"],
        )

    def _in_window(self, mask: np.ndarray) -> np.ndarray:
        totals = mask.cumsum(axis=1, dtype=np.int32)
        return totals[:, self.window :] - totals[:, : -self.window]


def _propagate_segment_states(
    controller: ThresholdController, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rerun stale segments in a sorted partition until each starts from its predecessor's end state."""
    carryover = {}
    for batch in batches:
        keys = list(zip(*(batch[name].to_pylist() for name in _SEGMENT_KEYS)))
        starts, ends, previous_ends = (
            batch[name].to_pylist() for name in ("start", "end", "handed")
        )
        to_array, expected_starts = (
            partial(pa.array, type=batch["start"].type),
            dict(zip(keys, previous_ends)) | carryover,
        )
        while stale_idx := [
            i for i, key in enumerate(keys) if expected_starts[key] != starts[i]
        ]:
            new_starts = [expected_starts[keys[i]] for i in stale_idx]
            runs = controller.advance(
                to_array(new_starts), batch["steps"].take(stale_idx)
            )
            for i, start, end in zip(
                stale_idx, new_starts, runs.field("end").to_pylist()
            ):
                starts[i], ends[i], expected_starts[keys[i][0], keys[i][1] + 1] = (
                    start,
                    end,
                    end,
                )
        carryover = {(keys[-1][0], keys[-1][1] + 1): ends[-1]}
        yield batch.select(_SEGMENT_KEYS).append_column(
            "start", to_array(starts)
        ).append_column("end", to_array(ends))


def _resolve_start_states(
    segments: DataFrame, controller: ThresholdController
) -> DataFrame:
    """Compute the ``start`` state each segment has in a sequential run. Only states are materialised between passes."""
    states = segments.select(*_SEGMENT_KEYS, "start", "run.end")
    chain_length = 1
    while True:
        previous_ends = states.selectExpr(
            "sensor_id", "segment + 1 AS segment", "end AS handed"
        )
        states = states.join(previous_ends, _SEGMENT_KEYS, "left").withColumns(
            {
                "handed": F.coalesce("handed", "start"),
                "chain": F.expr(f"segment div {chain_length}"),
            }
        )
        states, _, n_stale = materialize_and_count(states, F.expr("start != handed"))
        if not n_stale:
            return states.select(*_SEGMENT_KEYS, "start")
        stale_chains = (
            states.where("start != handed").select("sensor_id", "chain").distinct()
        )
        unchanged = states.join(stale_chains, stale_chains.columns, "left_anti").select(
            *_SEGMENT_KEYS, "start", "end"
        )
        recomputed = (
            states.join(stale_chains, stale_chains.columns, "left_semi")
            .join(segments.select(*_SEGMENT_KEYS, "steps"), _SEGMENT_KEYS)
            .repartition(*stale_chains.columns)
            .sortWithinPartitions(*_SEGMENT_KEYS)
            .mapInArrow(
                partial(_propagate_segment_states, controller),
                unchanged.schema.toNullable(),
            )
        )
        states = materialize(unchanged.union(recomputed))
        chain_length = chain_length * _CHAIN_GROWTH


def run_segments(
    outcomes: DataFrame,
    controller: ThresholdController = ThresholdController(),
    initial_states: DataFrame | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Split each sensor's outcomes into segments of ordered ``steps`` and add the controller's output as ``run``.

    ``initial_states`` optionally provides a ``state`` per ``sensor_id`` to resume from.
    """
    rows = outcomes.select("sensor_id", *ARRIVAL_ORDER, "attack_prob", "is_attack")
    step = F.struct("step_no", "verdict_id", "attack_prob", "is_attack")
    segments = (
        with_running_values(rows, ["sensor_id"], ARRIVAL_ORDER, number="step_no")
        .groupBy("sensor_id", F.expr(f"(step_no - 1) div {segment_rows} AS segment"))
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
    )
    start = F.struct(F.lit(controller.start_level), F.array()).cast(STATE_TYPE)
    if initial_states is not None:
        first_segment_states = initial_states.select(
            "sensor_id", F.lit(0).alias("segment"), "state"
        )
        segments = segments.join(first_segment_states, _SEGMENT_KEYS, "left")
        start = F.coalesce("state", start)

    @F.arrow_udf(_RUN_TYPE)
    def advance(starts: pa.Array, steps: pa.Array) -> pa.Array:
        return controller.advance(starts, steps)

    run = advance("start", "steps")
    segments = segments.select(
        *_SEGMENT_KEYS, "steps", start.alias("start")
    ).withColumn("run", run)
    segments, _, n_speculative = materialize_and_count(segments, F.col("segment") > 0)
    if not n_speculative:
        return segments
    resolved = (
        segments.where("segment > 0")
        .select(*_SEGMENT_KEYS, "steps")
        .join(_resolve_start_states(segments, controller), _SEGMENT_KEYS)
    )
    return segments.where("segment = 0").unionByName(resolved.withColumn("run", run))


def threshold_trace(segments: DataFrame) -> DataFrame:
    """Explode the output of :func:`run_segments` into one row per outcome, with its flag and updated threshold."""
    steps = segments.select(
        "sensor_id", F.inline(F.arrays_zip("steps", "run.flags", "run.levels"))
    )
    return steps.select(
        "steps.verdict_id",
        "sensor_id",
        "steps.step_no",
        F.col("flags").alias("flagged"),
        (F.col("levels") / 100).alias("threshold_after"),
    )
