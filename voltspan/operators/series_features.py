"""Past-only features of a series from one pass over its packed history.

``pack_series`` shuffles the panel once and keeps each series as one row of lists, so
later passes over the features need neither a shuffle nor a sort, and compute only the
features they are asked for. A history holds one value per hour of the series' own span,
so its size is bounded by time, never by the number of sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from voltspan.sources.raw_sessions import SERIES_KEYS

HOURS = "hours_in_series"


def pack_series(panel: DataFrame) -> DataFrame:
    """One row per series: its number of hours, and each other panel column as a list in hour order."""
    columns = [f for f in panel.schema.fields if f.name not in SERIES_KEYS]
    lists = [T.StructField(f.name, T.ArrayType(f.dataType)) for f in columns]
    schema = T.StructType([*[panel.schema[k] for k in SERIES_KEYS], T.StructField(HOURS, T.LongType()), *lists])

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["hour_ts"])).combine_chunks()
        ends = pa.array([0, rows.num_rows], "int32")
        packed = [pa.ListArray.from_arrays(ends, rows[f.name].combine_chunks()) for f in columns]
        keys = [rows[k].slice(0, 1).combine_chunks() for k in SERIES_KEYS]
        return pa.table([*keys, pa.array([rows.num_rows], "int64"), *packed], [f.name for f in schema.fields])

    return panel.groupBy(*SERIES_KEYS).applyInArrow(pack, schema)


def shifted(values: np.ndarray, rows: int, fill: float = np.nan) -> np.ndarray:
    """The value so many rows back."""
    return np.concatenate([np.full(min(rows, len(values)), fill), values[: max(len(values) - rows, 0)]])


def past_ewm(values: np.ndarray, span: int) -> np.ndarray:
    """m0 = x0, mi = (1 - a) m(i-1) + a xi with a = 2 / (span + 1); row i gets m(i-1), none for i < 2."""
    level = shifted(pd.Series(values, dtype="float64").ewm(span=span, adjust=False).mean().to_numpy(), 1)
    level[:2] = np.nan
    return level


def past_mean(values: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Mean of all earlier values in the row's slot, none under two of them."""
    order = np.argsort(slots, kind="stable")
    found = np.full(len(values), np.nan)
    for rows in np.split(order, np.flatnonzero(np.diff(slots[order])) + 1):
        found[rows[2:]] = np.cumsum(values[rows])[1:-1] / np.arange(2, len(rows))
    return found


def calendar_slots(hours: np.ndarray) -> dict[str, np.ndarray]:
    """Calendar columns that slots are made of, from hours as ``datetime64``; Monday is 0."""
    days = hours.astype("datetime64[D]").astype("i8")
    weekday = (days + 3) % 7
    month = hours.astype("datetime64[M]").astype("i8") % 12 + 1
    return {"hour": hours.astype("datetime64[h]").astype("i8") % 24, "day_of_week": weekday, "month": month, "is_weekend": (weekday >= 5).astype("i8")}


def past_spreads(values: np.ndarray, longest: int) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """A function of a window that gives mean and summed squared deviations of that many earlier values.

    Blocks of 1, 2, 4, ... values are merged, so nothing comes from differences of large totals.
    """
    place = np.arange(len(values))
    held = lambda size, back: np.clip(place + 1 - back, 0, size).astype("f8")

    def merged(n1, mean1, squares1, n2, mean2, squares2):
        gap, share = np.where(n2 > 0, mean2 - mean1, 0.0), n2 / np.maximum(n1 + n2, 1)
        return mean1 + gap * share, squares1 + np.where(n2 > 0, squares2, 0.0) + gap * gap * n1 * share

    blocks, size = {1: (values, np.zeros(len(values)))}, 1
    while 2 * size <= longest:
        earlier = [shifted(v, size, 0.0) for v in blocks[size]]
        blocks[2 * size] = merged(held(size, 0), *blocks[size], held(size, size), *earlier)
        size *= 2

    def spread(window: int) -> tuple[np.ndarray, np.ndarray]:
        back, found = 1, None
        for size in (1 << bit for bit in reversed(range(window.bit_length())) if window >> bit & 1):
            block = [shifted(v, back, 0.0) for v in blocks[size]]
            found = merged(held(back - 1, 1), *found, held(size, back), *block) if found else block
            back += size
        return found

    return spread


def feature_makers(spec, demand: np.ndarray, energy: np.ndarray, minutes: np.ndarray, occupancy: np.ndarray, hours: np.ndarray) -> dict[str, Callable[[], np.ndarray]]:
    """What computes each feature of a preset from the measures of one series."""
    from voltspan.operators.features import ENERGY_TARGET, TARGET, ewm_column_names, min_periods, std_min_periods

    place = np.arange(len(demand))
    measures = {TARGET: demand, ENERGY_TARGET: energy}
    slots = cache(lambda: calendar_slots(hours))
    totals = cache(lambda name: np.cumsum({"demand": demand, "squares": demand * demand, "energy": energy}[name]))
    window_total = lambda name, w: shifted(totals(name), 1) - shifted(totals(name), w + 1, 0.0)
    spreads = cache(lambda name: past_spreads({"energy": energy, "occupancy": occupancy}[name], max(spec.energy_family_windows)))
    spread = cache(lambda name, w: spreads(name)(w))

    def gated(values: np.ndarray, w: int, least: int) -> np.ndarray:
        return np.where(np.minimum(place, w) >= least, values, np.nan)

    def deviation(w: int) -> np.ndarray:
        n, total = np.minimum(place, w), window_total("demand", w)
        return np.sqrt(np.maximum((n * window_total("squares", w) - total * total) / np.maximum(n * (n - 1), 1), 0.0))

    def extreme(w: int, kind: str) -> np.ndarray:
        return shifted(getattr(pd.Series(demand).rolling(w, min_periods=1), kind)().to_numpy(), 1)

    def slot_mean(measure: str, parts: tuple[str, ...]) -> np.ndarray:
        number = np.zeros(len(demand), "i8")
        for part in parts:
            number = number * 100 + slots()[part]
        return past_mean(measures[measure], number)

    known = np.maximum(place, 1)
    made = {}
    for n in spec.session_lags:
        made[f"lag_{n}h_sessions"] = lambda n=n: shifted(demand, n)
        made[f"lag_{n}h_energy"] = lambda n=n: shifted(energy, n)
    for n in spec.occupancy_lags:
        made[f"occupied_minutes_lag_{n}h"] = lambda n=n: shifted(minutes, n)
        made[f"occupancy_rate_lag_{n}h"] = lambda n=n: shifted(occupancy, n)
    for w in spec.windows:
        m = min_periods(w)
        made[f"rolling_{w}h_sessions"] = lambda w=w, m=m: gated(window_total("demand", w) / np.minimum(known, w), w, m)
        made[f"rolling_{w}h_sessions_std"] = lambda w=w: gated(deviation(w), w, std_min_periods(w))
        made[f"rolling_max_{w}h_sessions"] = lambda w=w, m=m: gated(extreme(w, "max"), w, m)
        made[f"rolling_min_{w}h_sessions"] = lambda w=w, m=m: gated(extreme(w, "min"), w, m)
        made[f"rolling_sum_{w}h_sessions"] = lambda w=w, m=m: gated(window_total("demand", w), w, m)
        made[f"rolling_{w}h_energy"] = lambda w=w, m=m: gated(window_total("energy", w) / np.minimum(known, w), w, m)
    for name, measure, span in ewm_column_names(spec.ewm_spans):
        made[name] = lambda measure=measure, span=span: past_ewm(measures[measure], span)
    for chosen, measure in ((spec.demand_slots, TARGET), (spec.energy_slots, ENERGY_TARGET)):
        for name, parts in chosen.items():
            made[name] = lambda measure=measure, parts=parts: slot_mean(measure, parts)
    if spec.extended:
        for n in spec.energy_family_lags:
            made[f"energy_lag_{n}h"] = lambda n=n: shifted(energy, n)
        for w in spec.energy_family_windows:
            m = min_periods(w)
            made[f"energy_rolling_{w}h_mean"] = lambda w=w, m=m: gated(spread("energy", w)[0], w, m)
            made[f"energy_rolling_{w}h_std"] = lambda w=w: gated(np.sqrt(spread("energy", w)[1] / np.maximum(np.minimum(place, w) - 1, 1)), w, std_min_periods(w))
            made[f"energy_rolling_{w}h_sum"] = lambda w=w, m=m: gated(spread("energy", w)[0] * np.minimum(place, w), w, m)
        for w, least in ((24, 2), (168, 4)):
            made[f"rolling_{w}h_occupancy"] = lambda w=w, least=least: gated(spread("occupancy", w)[0], w, least)
    return made


def series_feature_names(spec) -> list[str]:
    return list(feature_makers(spec, *[np.zeros(0)] * 4, np.zeros(0, "datetime64[us]")))


def with_series_features(packed: DataFrame, spec, names: list[str], keep: list[str]) -> DataFrame:
    """One row per hour of each packed series, with its panel columns ``keep`` and the named features."""
    measures = ["session_count", "total_energy_kwh", "occupied_minutes", "occupancy_rate_proxy"]
    kept = [T.StructField(c, packed.schema[c].dataType.elementType) for c in keep]
    schema = T.StructType([*[packed.schema[k] for k in SERIES_KEYS], *kept, *[T.StructField(n, T.DoubleType()) for n in names]])
    read = list(dict.fromkeys(["hour_ts", *measures, *keep]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = {c: batch.column(c)[i].values for c in read}
                values = [own[m].cast("float64").to_numpy(zero_copy_only=False) for m in measures]
                made = feature_makers(spec, *values, own["hour_ts"].cast("int64").to_numpy().view("datetime64[us]"))
                columns = [pa.repeat(batch.column(k)[i], len(own["hour_ts"])) for k in SERIES_KEYS]
                columns += [own[c] for c in keep] + [pa.array(made[n](), from_pandas=True) for n in names]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return packed.select(*SERIES_KEYS, *read).mapInArrow(unpack, schema)
