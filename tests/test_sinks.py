"""Single-file report sinks, written to fresh temporary folders and read back."""

import os
import tempfile

import pytest

from tripflow.plans import pair_reports
from tripflow.sinks import text
from tripflow.sinks.text import finish_replacement, write_single_file, write_single_files
from compare import data_dir


def test_single_file_round_trip(spark):
    out = tempfile.mkdtemp(prefix="tripflow-sink-")
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "value string").repartition(3)
    path = write_single_file(df, out, "easy_test.txt")
    assert os.listdir(out) == ["easy_test.txt"]
    with open(path) as f:
        assert sorted(f.read().splitlines()) == ["a", "b", "c"]
    write_single_file(df.limit(0).union(spark.createDataFrame([("d",)], "value string")), out, "easy_test.txt")
    assert os.listdir(out) == ["easy_test.txt"]
    with open(path) as f:
        assert f.read() == "d\n"


def test_empty_result_gives_empty_file(spark):
    out = tempfile.mkdtemp(prefix="tripflow-sink-")
    path = write_single_file(spark.createDataFrame([], "value string"), out, "hard_test.txt")
    assert os.path.getsize(path) == 0


@pytest.mark.parametrize("variant", ["counted", "per_trip", "known"])
def test_both_reports_hold_the_query_lines(spark, variant):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="tripflow-reports-")
    easy, hard = pair_reports.write_reports(spark, folder, out, variant)
    with open(easy) as f:
        easy_lines = sorted(f.read().splitlines())
    with open(hard) as f:
        hard_lines = f.read().splitlines()
    counts = pair_reports.ride_counts(spark, folder)
    assert easy_lines == sorted(
        f"{r.start_station_id},{r.end_station_id},{r.ride_count}" for r in counts.collect()
    )
    expected = {"counted": pair_reports.pair_totals, "per_trip": pair_reports.pair_totals_per_trip,
                "known": pair_reports.pair_totals_known}[variant](spark, folder)
    assert len(hard_lines) == expected.count() == len(set(hard_lines))


@pytest.mark.parametrize("moves", range(4))
def test_a_stopped_replacement_needs_no_clean_up(spark, monkeypatch, moves):
    """Stops before each of the moves that a replacement makes: the note of both files, then each file."""
    out = tempfile.mkdtemp(prefix="tripflow-replaced-")

    def lines(word):
        return {name: spark.createDataFrame([(f"{word} {name}",)], "value string") for name in ("a.txt", "b.txt")}

    def held():
        return [open(os.path.join(out, name)).read().split()[0] for name in ("a.txt", "b.txt")]

    write_single_files(lines("old"), out)
    done, move = [], text._move_over

    def stop(*args):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(args)
        move(*args)

    with monkeypatch.context() as stopped:
        stopped.setattr(text, "_move_over", stop)
        if moves < 3:
            with pytest.raises(KeyboardInterrupt):
                write_single_files(lines("new"), out)
        else:
            write_single_files(lines("new"), out)
    assert held() == {0: ["old", "old"], 1: ["old", "old"], 2: ["new", "old"], 3: ["new", "new"]}[moves]
    finish_replacement(spark, out)
    assert held() == (["new", "new"] if moves else ["old", "old"])
    write_single_files(lines("last"), out)
    assert held() == ["last", "last"]
    finish_replacement(spark, out)
    assert held() == ["last", "last"]
