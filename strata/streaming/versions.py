"""The newest version of each record as keyed streaming state, from which later versions are numbered."""

from __future__ import annotations

from collections import defaultdict, namedtuple
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from strata.functions import source_time
from strata.operators import bundles, history as hist

#: Groups of records, by a hash of their key, that share an entry of the state.  Each entry costs some
#: milliseconds in a micro-batch, however many records it holds.  A checkpoint holds for one number.
GROUPS = 1024

#: What the state keeps of the newest versions of a group's records, a list of each; times in microseconds.
NEWEST = {"resource_type": "string", "resource_id": "string", "version": "bigint", "source_micros": "bigint",
          "extraction_micros": "bigint", "record_hash": "string"}

#: A landed record on its way through the state.
Record = namedtuple("Record", ["resource_type", "resource_id", "record_hash", "source_micros", "extraction_micros", "resource_json",
                               "fhir_last_updated", "source_file", "page_number", "api_url_or_params", "loaded_at"])

#: Stands for a missing time or page number, which comes before all others.
MISSING = -2**63


class NumberVersions(StatefulProcessor):
    """Numbers the versions that a micro-batch adds to a group of records.

    Of each content the copy extracted last counts, then that of the greatest source file.  In the order
    of source time, extraction and hash, those after a record's newest version are new unless they repeat
    the content before them.  Only one row for each content of the batch is held."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", ", ".join(f"{c} array<{t}>" for c, t in NEWEST.items()))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues: TimerValues) -> None:
        self.newest.update(tuple(list(initialState[c].iloc[0]) for c in NEWEST))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        copies: dict[tuple, dict[str, tuple]] = defaultdict(dict)
        for frame in rows:
            for row in map(Record._make, zip(*(frame[c] for c in Record._fields))):
                rank = (row.extraction_micros, row.source_file is not None, row.source_file or "", row.page_number)
                contents = copies[row.resource_type, row.resource_id]
                if row.record_hash not in contents or rank > contents[row.record_hash][0]:
                    contents[row.record_hash] = rank, row
        newest = {(kind, name): version for kind, name, *version in zip(*(self.newest.get() or ()))}
        added, changed = [], False
        for record, contents in copies.items():
            number, *start = newest.get(record, (0,))
            start = tuple(start)
            place, seen = start, start and start[-1]
            for at, row in sorted(((r.source_micros, r.extraction_micros, r.record_hash), r) for _, r in contents.values()):
                if (not start or at > start) and row.record_hash != seen:
                    number, place, seen = number + 1, at, row.record_hash
                    added.append((*row, number))
            if place != start:
                newest[record], changed = (number, *place), True
        if changed:
            self.newest.update(tuple(map(list, zip(*((*record, *version) for record, version in newest.items())))))
            yield pd.DataFrame(added, columns=[*Record._fields, "version"])

    def close(self) -> None:
        pass


def _micros(time: str | Column) -> Column:
    return F.coalesce(F.unix_micros(time), F.lit(MISSING))


def new_versions(landing_stream: DataFrame, base_history: DataFrame) -> DataFrame:
    """The versions that a stream of landing rows adds to ``base_history``, each valid from the start of its
    micro-batch.  The stored history is read once, to fill the state before the first batch."""
    group = F.pmod(F.hash(*hist.KEY), F.lit(GROUPS)).alias("record_group")
    records = bundles.landed_records(landing_stream).withColumns({
        "loaded_at": F.unix_micros(F.current_timestamp()), "source_micros": _micros("source_time"),
        "extraction_micros": _micros("extraction_timestamp"), "page_number": F.coalesce("page_number", F.lit(MISSING))})
    stored = hist.current_versions(base_history.filter(F.col("version").isNotNull())).select(
        *hist.KEY, "version", _micros(source_time("fhir_last_updated", "extraction_timestamp")).alias("source_micros"),
        _micros("extraction_timestamp").alias("extraction_micros"), "record_hash")
    listed = stored.groupBy(group).agg(F.collect_list(F.struct(*NEWEST)).alias("n")).select("record_group", *[F.col(f"n.{c}") for c in NEWEST])
    numbers = ("source_micros", "extraction_micros", "page_number", "loaded_at", "version")
    schema = ", ".join(f"{c} {'bigint' if c in numbers else 'string'}" for c in [*Record._fields, "version"])
    numbered = records.select(*Record._fields, group).groupBy("record_group").transformWithStateInPandas(
        NumberVersions(), schema, outputMode="Append", timeMode="None", initialState=listed.groupBy("record_group"))
    return numbered.select(
        "resource_json", "resource_id", "fhir_last_updated", F.col("source_file").alias("_source_file"), "resource_type", "record_hash",
        F.timestamp_micros(F.nullif("extraction_micros", F.lit(MISSING))).alias("extraction_timestamp"), "api_url_or_params",
        F.timestamp_micros("loaded_at").alias("valid_from"), "version")
