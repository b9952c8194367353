"""Feature specs, the feature store and feature assembly over the timeline.

A feature spec row names an output column and a generator:

- ``window``   an aggregator over the key group, whole (``dt`` null) or over
               the trailing ``dt`` minutes ending at the row;
- ``delta``    shifted seconds to the n-th next (``offset = -n``) or previous
               (``offset = n``) row of the key group;
- ``fourrier`` the spectral regularity score of the row's key group and
               ``dt``-minute bucket;
- any name registered with :func:`register_generator`.

Features are computed on the whole timeline (train, test and context rows)
before any sampling, ordered by ``(t, row_id)``. The store keeps one Parquet
table per computed batch, ``(row_id, <features>)``, under the shared working
folder; a batch is visible once committed, so a stopped build resumes with
exactly the missing features.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.delta import Neighbour, neighbour_deltas
from clickforge.operators.group import GROUP_AGGREGATORS, GroupSpec, attach_counts, attach_group_stats
from clickforge.operators.spectral import attach_spread
from clickforge.operators.trailing import TRAILING_AGGREGATORS, TrailingSpec, TrailingWindow, trailing_windows
from clickforge.plans.ingest import restore_types, type_ranges
from clickforge.plans.timeline import timeline
from clickforge.sources import store
from clickforge.sources.tables import read_table

FEATURE_COLUMNS = ("ip", "app", "device", "os", "channel", "day", "hour", "click_time", "row_id")
ALIASES = {"target": ("target", "is_attributed"), "sub": ("sub", "click_id")}


@dataclass(frozen=True)
class FeatureSpec:
    name: str
    generator: str
    grouped: tuple[str, ...]
    aggregated: str | None = None
    aggregator: str | None = None
    dt: int | None = None
    offset: int | None = None

    @staticmethod
    def from_row(row) -> "FeatureSpec":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return FeatureSpec(d["name"], d["generator"], tuple(d["grouped"]), d.get("aggregated"),
                           d.get("aggregator"), d.get("dt"), d.get("offset"))

    def family(self) -> tuple:
        """Features of one family are computed in one plan."""
        if self.generator == "window":
            return ("window", self.grouped, self.dt)
        return (self.generator, self.grouped, self.dt, self.offset, self.name)


Generator = Callable[[DataFrame, Sequence[FeatureSpec]], DataFrame]
_CUSTOM: dict[str, Generator] = {}


def register_generator(name: str, fn: Generator) -> None:
    """Plug in a generator: ``fn(timeline_rows, specs)`` must return the
    rows with one added column per spec, named by the spec."""
    if name in ("window", "delta", "fourrier"):
        raise ValueError(f"{name!r} is a built-in generator")
    _CUSTOM[name] = fn


def load_spec(spark: SparkSession, data_dir: str) -> list[FeatureSpec]:
    """The spec table is a handful of rows; it is read to the driver as
    configuration."""
    return [FeatureSpec.from_row(r) for r in read_table(spark, data_dir, "feature_spec").collect()]


def validate(specs: Iterable[FeatureSpec], columns: Sequence[str]) -> None:
    for s in specs:
        known = s.generator in ("window", "delta", "fourrier") or s.generator in _CUSTOM
        if not known:
            raise ValueError(f"{s.name}: unknown generator {s.generator!r}")
        for c in list(s.grouped) + ([s.aggregated] if s.aggregated else []):
            if c not in columns:
                raise ValueError(f"{s.name}: unknown column {c!r}")
        if s.generator == "window":
            allowed = GROUP_AGGREGATORS if s.dt is None else TRAILING_AGGREGATORS
            if s.aggregator not in allowed:
                raise ValueError(f"{s.name}: unknown aggregator {s.aggregator!r}")
        if s.generator == "delta" and not s.offset:
            raise ValueError(f"{s.name}: delta needs a non-zero offset")
        if s.generator == "fourrier" and not s.dt:
            raise ValueError(f"{s.name}: fourrier needs dt")


def compute_family(rows: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Adds the columns of one family of specs to the timeline rows."""
    first = specs[0]
    keys = list(first.grouped)
    if first.generator == "fourrier":
        return attach_spread(rows, keys, "click_time", int(first.dt), first.name)
    return _CUSTOM[first.generator](rows, specs)


def group_features(rows: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Adds all features over whole groups to the timeline rows. Counts that have
    the first count's first key in common are made together."""
    counts = [s for s in specs if s.aggregator == "count" and not s.aggregated and s.grouped]
    counts = [s for s in counts if s.grouped[0] == counts[0].grouped[0]]
    out = attach_counts(rows, {s.name: s.grouped for s in counts}) if counts else rows
    for own in families([s for s in specs if s not in counts]):
        out = attach_group_stats(out, own[0].grouped, [GroupSpec(s.name, s.aggregator, s.aggregated) for s in own], order_col="row_id", source=rows)
    return out


def trailing_features(rows: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Adds all features over trailing windows to the timeline rows."""
    windows = [TrailingWindow(own[0].grouped, 60 * int(own[0].dt), [TrailingSpec(s.name, s.aggregator, s.aggregated) for s in own])
               for own in families(specs)]
    out = trailing_windows(rows, windows, "click_time", ["row_id"])
    casts = {s.name: F.col(s.name).cast(rows.schema[s.aggregated].dataType)
             for s in specs if s.aggregator in ("max", "min") and s.aggregated}
    return out.withColumns(casts) if casts else out


def families(specs: Sequence[FeatureSpec]) -> list[list[FeatureSpec]]:
    groups: dict[tuple, list[FeatureSpec]] = {}
    for s in specs:
        groups.setdefault(s.family(), []).append(s)
    return list(groups.values())


# Store ----------------------------------------------------------------------

def store_path(spark: SparkSession, data_dir: str) -> str:
    return store.work_path(spark, data_dir, "features")


def stored_features(spark: SparkSession, data_dir: str, specs: Sequence[FeatureSpec] = ()) -> dict[str, str]:
    """Stored feature name -> table path (only committed tables count; the
    table written last wins). Features of ``specs`` that were computed by
    another definition are left out. Reads only Parquet footers."""
    base = store_path(spark, data_dir)
    wanted = {s.name: repr(s) for s in specs}
    found: dict[str, str] = {}
    defined: dict[str, str | None] = {}
    for d in store.list_dirs(spark, base):
        path = f"{base}/{d}"
        if d in ALIASES or not store.committed(spark, path):
            continue
        for field in spark.read.parquet(path).schema:
            if field.name != "row_id":
                found[field.name] = path
                defined[field.name] = field.metadata.get("definition")
    return {c: path for c, path in found.items() if defined[c] is None or defined[c] == wanted.get(c, defined[c])}


def write_feature(spark: SparkSession, data_dir: str, frame: DataFrame, names: Sequence[str],
                  table: str | None = None, specs: Sequence[FeatureSpec] = ()) -> str:
    """Write ``(row_id, *names)`` as one stored table, replacing any table of
    the same name.

    Integers are stored in the smallest type that holds them. Each column keeps its
    declared type, and its definition if it is in ``specs``, as metadata."""
    table = table or (names[0] if len(names) == 1 else
                      "batch-" + hashlib.sha1("+".join(sorted(names)).encode()).hexdigest()[:10])
    path = f"{store_path(spark, data_dir)}/{table}"
    found = {s.name: {"definition": repr(s)} for s in specs}
    declared = {f.name: f.dataType.simpleString() for f in frame.schema if f.name in names}
    # Written first, so that the ranges don't compute the features again.
    wide = store.written(frame.select("row_id", *names), "features")
    integers = [n for n in names if declared[n] in ("bigint", "int", "smallint")]
    narrow = {r["column"]: r["narrow_type"] for r in type_ranges(wide, integers).collect()} if integers else {}
    store.write_table(wide.select("row_id", *[F.col(n).cast(narrow.get(n, declared[n])).alias(n, metadata={"declared": declared[n], **found.get(n, {})})
                                              for n in names]), path)
    return path


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with the declared types of its features."""
    rows = spark.read.parquet(path)
    return restore_types(rows, {f.name: f.metadata["declared"] for f in rows.schema if "declared" in f.metadata})


def read_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``(row_id, name)`` for a stored feature or the aliases ``target``
    (label of labelled rows) and ``sub`` (id of rows to score). An unknown
    name is an error."""
    if name in ALIASES:
        timeline(spark, data_dir)
        alias, column = ALIASES[name]
        path = f"{store_path(spark, data_dir)}/{alias}"
        return spark.read.parquet(path).select("row_id", F.col(column).alias(alias))
    where = stored_features(spark, data_dir)
    if name in where:
        return read_stored(spark, where[name]).select("row_id", name)
    tl = timeline(spark, data_dir)
    if name in tl.columns and name != "row_id":
        return tl.select("row_id", name)
    raise KeyError(f"unknown feature {name!r}")


def _kind(spec: FeatureSpec) -> str:
    if spec.generator == "window":
        return "window" if spec.dt is None else "trailing"
    return spec.generator


def build(spark: SparkSession, data_dir: str, specs: Sequence[FeatureSpec]) -> list[str]:
    """Compute and store every spec'd feature that is not stored yet and
    return the names computed now. Families of one generator kind are
    chained in one plan and written as one table, so a build is a handful
    of jobs; each written table commits on its own, so a stopped build
    resumes with the kinds still missing."""
    rows = timeline(spark, data_dir)
    validate(specs, rows.columns)
    have = stored_features(spark, data_dir, specs)
    todo = [s for s in specs if s.name not in have]
    kinds: dict[str, list[FeatureSpec]] = {}
    for s in todo:
        kinds.setdefault(_kind(s), []).append(s)
    done = []
    for kind, kind_specs in kinds.items():
        frame = rows.select(*FEATURE_COLUMNS)
        if kind == "window":
            frame = group_features(frame, kind_specs)
        elif kind == "trailing":
            frame = trailing_features(frame, kind_specs)
        elif kind == "delta":
            frame = neighbour_deltas(frame, [Neighbour(s.name, s.grouped, int(s.offset)) for s in kind_specs], "click_time", ["row_id"])
        else:
            for fam in families(kind_specs):
                frame = compute_family(frame, fam)
        names = [s.name for s in kind_specs]
        write_feature(spark, data_dir, frame, names, specs=kind_specs)
        done += names
    return done


def assemble(spark: SparkSession, data_dir: str, names: Sequence[str],
             spine: DataFrame | None = None) -> DataFrame:
    """Left-join the requested features onto ``spine`` (default: every
    timeline row) by row id; features stored in one table are read with one
    scan."""
    rows = spine if spine is not None else timeline(spark, data_dir).select("row_id")
    where = stored_features(spark, data_dir)
    tl_cols = set(timeline(spark, data_dir).columns)
    by_table: dict[str, list[str]] = {}
    for n in names:
        if n in rows.columns:
            continue
        if n in where:
            by_table.setdefault(where[n], []).append(n)
        elif n in tl_cols or n in ALIASES:
            by_table.setdefault("timeline" if n in tl_cols else n, []).append(n)
        else:
            raise KeyError(f"unknown feature {n!r}")
    for table, cols in by_table.items():
        if table == "timeline":
            part = timeline(spark, data_dir).select("row_id", *cols)
        elif table in ALIASES:
            part = read_feature(spark, data_dir, table)
        else:
            part = read_stored(spark, table).select("row_id", *cols)
        rows = rows.join(part, on="row_id", how="left")
    return rows
