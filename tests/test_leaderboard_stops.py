"""The live leaderboard, stopped after each of its writes in turn."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tillroll.streaming.leaderboard import Leaderboard

START = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=dt.UTC)


class Stopped(Exception):
    pass


def seconds(n: int) -> int:
    return int((START.timestamp() + n) * 1_000_000)


def rows(spark, specs):
    made = [(START + dt.timedelta(seconds=s), product, units) for s, product, units in specs]
    return spark.createDataFrame(made, "received_at timestamp, product_id string, quantity int")


def run(spark, folder, stop_in=None, after=0):
    """Two micro-batches, three moves of the clock and the end; step ``stop_in`` stops once after so many writes.

    A stopped batch is replayed, as its stream would; a stopped move of the clock is not.
    Returns the published table and whether the stop took place.
    """
    board = Leaderboard(spark, str(folder))
    first = rows(spark, [(1, "P1", 3), (12, "P2", 5), (31, "P1", 2)])
    late = rows(spark, [(44, "P3", 4), (13, "P1", 9), (48, "P2", 1)])
    steps = [
        lambda: board.handle_batch(first, 0),
        lambda: board.advance(seconds(41)),
        lambda: board.advance(seconds(52)),
        lambda: board.handle_batch(late, 1),
        lambda: board.advance(seconds(65)),
        board.close,
    ]
    plain, stopped = DataFrameWriter.parquet, False
    for number, step in enumerate(steps):
        writes = itertools.count()

        def parquet(self, *args, writes=writes, **kwargs):
            if next(writes) == after:
                raise Stopped
            plain(self, *args, **kwargs)

        if number == stop_in:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(DataFrameWriter, "parquet", parquet)
                try:
                    step()
                except Stopped:
                    stopped = True
            board = Leaderboard(spark, str(folder))
            if number in (0, 3, 5):
                step()
        else:
            step()
    return sorted(map(tuple, board.published().collect())), stopped


def test_no_window_is_lost_after_any_stop(spark, tmp_path):
    whole, _ = run(spark, tmp_path / "whole")
    # Windows start every 10 s from 11:59:40 to 12:00:40, and each has rows.
    assert len({r[0] for r in whole}) == 7
    stops = 0
    # A move of the clock, and a batch with late rows.
    for step in (1, 3):
        for after in itertools.count():
            table, stopped = run(spark, tmp_path / f"{step}-{after}", step, after)
            assert table == whole, (step, after)
            if not stopped:
                break
            stops += 1
    assert stops >= 6
