"""Tests for the text formats and the jobs that read and write them. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from hopgraph import cli
from hopgraph.jobs import edge_files, state_files
from hopgraph.queries.single_source import neighborhood_subgraph
from hopgraph.sources import edge_text
from hopgraph.sources.text import MalformedInputError, ValidationResult, write_lines
from hopgraph.sources.versions import VersionStore
from tests.graphs import (
    EDGES_WITH_SINKS,
    collect_by_id,
    read_sorted_lines,
    get_file_mtimes,
    make_df,
    collect_sorted,
    write_file,
)

EDGE_LINES = [f"{src}\t{dst}" for src, dst in EDGES_WITH_SINKS]
FINAL_STATE = [
    "1\t0|NEGRO|2,2,3",
    "2\t1|NEGRO|2,4",
    "3\t1|NEGRO|1,4",
    "4\t2|NEGRO|",
    "7\t2147483647|BLANCO|1,8",
]


@pytest.fixture
def clean(tmp_path):
    return write_file(tmp_path / "clean", "edges.tsv", EDGE_LINES)


@pytest.fixture
def dirty(tmp_path):
    return write_file(tmp_path / "dirty", "edges.tsv", [*EDGE_LINES, "", "broken"])


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    ("line", "by_tab", "by_whitespace", "by_four_spaces"),
    [
        ("1\t2", ("1", "2"), ("1", "2"), None),
        ("1    2", None, ("1", "2"), ("1", "2")),
        ("1     2", None, ("1", "2"), ("1", " 2")),
        ("1\t2\t9", None, ("1", "2"), None),
        (" 01\t2", (" 01", "2"), ("01", "2"), None),
        ("3\t", ("3", None), None, None),
        ("\t3", ("", "3"), None, None),
        ("1\xa02", None, None, None),
        ("", None, None, None),
    ],
)
def test_line_parsing_for_each_separator(
    spark, line, by_tab, by_whitespace, by_four_spaces
):
    lines = make_df(spark, [(line,)], "line STRING")
    for parsed, expected in [
        (edge_text.parse_fields(lines), by_tab),
        (edge_text.parse_tokens(lines), by_whitespace),
        (edge_text.parse_fields(lines, edge_text.FOUR_SPACES), by_four_spaces),
    ]:
        assert collect_sorted(parsed.accepted) == ([expected] if expected else [])
        assert len(parsed.rejected.collect()) == (expected is None)


def test_separator_is_matched_literally(spark):
    lines = make_df(spark, [("a.|b",), ("ax|b",)], "line STRING")
    assert collect_sorted(
        edge_text.parse_fields(lines, ".|", reserved=",|").accepted
    ) == [("a", "b")]


def test_edge_files_round_trip(spark, tmp_path, out):
    edges = make_df(
        spark, [("", "é"), ('"a"', None), ("null", " 1")], "src STRING, dst STRING"
    )
    edge_text.write_edges(edges, str(tmp_path / "files"))
    loaded = edge_files.load_edge_table(
        spark, str(tmp_path / "files"), out, strict=True
    )
    assert collect_sorted(loaded) == collect_sorted(edges)


@pytest.mark.parametrize("query", [neighborhood_subgraph])
def test_subgraph_is_exported_as_edge_list(spark, small_dir, out, query):
    edges = query(spark, small_dir, export_dir=out).collect()
    assert read_sorted_lines(out) == sorted(f"{edge.src}\t{edge.dst}" for edge in edges)


def test_search_writes_tuples_quarantines_and_reports_progress(
    spark, dirty, out, caplog
):
    with caplog.at_level("INFO", logger="hopgraph"):
        edge_files.search_edge_files(spark, dirty, "1", out, single_file=True)
    assert read_sorted_lines(out) == [
        "('1', '0|NEGRO|2,2,3')",
        "('2', '1|NEGRO|2,4')",
        "('3', '1|NEGRO|1,4')",
        "('4', '2|NEGRO|')",
        "('7', '9223372036854775807|BLANCO|1,8')",
    ]
    assert len(list(Path(out).glob("part-*"))) == 1
    rejected = collect_sorted(
        spark.read.parquet(f"{out}-rejected").select("line", "file")
    )
    assert [line for line, file in rejected if file.endswith("edges.tsv")] == [
        "",
        "broken",
    ]
    progress = [
        message.split(":")[0] for message in caplog.messages if "frontier" in message
    ]
    assert progress == ["round 1", "round 2", "round 3"]


@pytest.fixture
def file_system_that_can_concat(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overrides = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in overrides.items():
        hadoop_conf.set(name, value)
    yield
    for name in overrides:
        hadoop_conf.unset(name)


@pytest.mark.parametrize("can_concat", [True, False])
@pytest.mark.parametrize("n_lines", [0, 2, 1_000])
def test_single_file_output_concatenates_part_files(
    spark, out, request, monkeypatch, n_lines, can_concat
):
    if can_concat:
        request.getfixturevalue("file_system_that_can_concat")
    monkeypatch.setattr(type(spark.range(0)), "repartition", None)
    lines = spark.range(n_lines, numPartitions=4).selectExpr("concat('é', id) AS line")
    write_lines(lines, out, single_file=True)
    assert [file.name for file in Path(out).iterdir()] == ["part-00000.txt"]
    assert read_sorted_lines(out) == sorted(f"é{i}" for i in range(n_lines))


JOBS = {
    "search": lambda spark, in_dir, out_dir, **kw: edge_files.search_edge_files(
        spark, in_dir, "1", out_dir, **kw
    ),
    "init": lambda spark, in_dir, out_dir, **kw: edge_files.write_initial_state(
        spark, in_dir, "1", out_dir, **kw
    ),
    "load edges": edge_files.load_edge_table,
    "load state": state_files.load_state_table,
    "fixpoint": state_files.run_state_files,
    "two phases": lambda spark, in_dir, out_dir, **kw: state_files.two_phase_search(
        spark, in_dir, "1", out_dir, **kw
    ),
    "preview": lambda spark, in_dir, out_dir, **kw: edge_files.preview_first_round(
        spark, in_dir, "1", "\t", out_dir, **kw
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_strict_job_fails_without_writing(spark, dirty, out, job):
    with pytest.raises(MalformedInputError):
        JOBS[job](spark, dirty, out, strict=True)
    assert not Path(out).exists()


@pytest.mark.parametrize("job", ["search", "init", "load edges", "load state"])
def test_existing_output_directory_is_not_overwritten(spark, clean, out, job):
    write_file(Path(out), "precious.txt", ["keep"])
    mtimes_before = get_file_mtimes(Path(out).parent)
    with pytest.raises(FileExistsError):
        JOBS[job](spark, clean, out)
    assert get_file_mtimes(Path(out).parent) == mtimes_before


@pytest.mark.parametrize("infinity", [2**31 - 1, 2**63 - 1])
def test_state_export_round_trips_and_quarantines_invalid_data(
    spark, tmp_path, out, infinity
):
    valid_rows = [
        ("a", 0, "GRAY", ["GRIS", "b", "b"]),
        ("b ", None, "WHITE", []),
        ("é", 3, "BLACK", ["a"]),
    ]
    invalid_rows = [
        ("c", 1, "GRAY", ["x|y", "", None, "a"]),
        ("d\n", 1, "GRAY", []),
        ("e", -1, "GRAY", []),
    ]
    state = make_df(spark, valid_rows + invalid_rows, "vertex_states")
    state_files.export_state(state, out, infinity=infinity)
    assert f"b \t{infinity}|BLANCO|" in read_sorted_lines(out)
    loaded = state_files.load_state_table(
        spark, out, str(tmp_path / "table"), strict=True
    )
    assert collect_sorted(loaded) == sorted([*valid_rows, ("c", 1, "GRAY", ["a"])])
    rejected = spark.read.parquet(f"{out}-rejected").select("id", "entry")
    assert collect_sorted(rejected) == [
        ("c", ""),
        ("c", "x|y"),
        ("d\n", None),
        ("e", None),
    ]
    with pytest.raises(FileExistsError):
        state_files.export_state(state, out)


def test_two_phase_search_resumes_after_failed_round(spark, dirty, out, monkeypatch):
    def fail_in_round_three(lines, path):
        if path.endswith("round-00003"):
            write_file(Path(path), "part-0.txt", ["1\t99|GRIS|torn"])
            raise OSError("disk full")
        write_lines(lines, path)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(state_files, "write_lines", fail_in_round_three)
        state_files.two_phase_search(spark, dirty, "1", out)
    mtimes_after_failure = get_file_mtimes(out)

    result = state_files.two_phase_search(spark, dirty, "1", out)
    assert (result.last_round, read_sorted_lines(result.folder)) == (4, FINAL_STATE)
    assert "2\t1|GRIS|2,4" in read_sorted_lines(f"{out}/round-00001")
    assert mtimes_after_failure.items() <= get_file_mtimes(out).items()

    mtimes_after_success = get_file_mtimes(out)
    assert state_files.two_phase_search(spark, dirty, "1", out).last_round == 4
    assert get_file_mtimes(out) == mtimes_after_success
    with pytest.raises(ValueError, match="source"):
        state_files.two_phase_search(spark, dirty, "7", out)


@pytest.mark.parametrize("job", JOBS)
def test_job_that_fails_after_quarantining_can_be_retried(
    spark, dirty, out, monkeypatch, job
):
    original_quarantine = ValidationResult.quarantine

    def quarantine_then_fail(*args):
        original_quarantine(*args)
        raise OSError("machine lost")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(ValidationResult, "quarantine", quarantine_then_fail)
        JOBS[job](spark, dirty, out)
    JOBS[job](spark, dirty, out)
    assert any(Path(out).rglob("_SUCCESS"))


def store_first_round(spark, root, lines, n_lines):
    Path(root).mkdir()
    round_dir = write_file(Path(root, "round-00001"), "part-0", lines)
    VersionStore(spark, root, "round", first=1).seal(
        1, round_dir, unchanged=False, n_lines=n_lines
    )


@pytest.mark.parametrize("lines", [[*FINAL_STATE[:-1], "7\t21474"], FINAL_STATE[1:]])
def test_resume_fails_on_corrupt_round(spark, clean, out, lines):
    store_first_round(spark, out, lines, n_lines=5)
    with pytest.raises(Exception, match="damaged state file|has n_lines 5, not 4"):
        state_files.two_phase_search(spark, clean, "1", out)


def test_search_resumes_from_gray_vertices(spark, clean, out):
    lines = [FINAL_STATE[0], "2\t1|GRIS|2,4", "3\t1|GRIS|1,4", FINAL_STATE[-1]]
    store_first_round(spark, out, lines, n_lines=4)
    result = state_files.two_phase_search(spark, clean, "1", out)
    assert "4\t2|GRIS|" in read_sorted_lines(f"{out}/round-00002")
    assert (result.last_round, read_sorted_lines(result.folder)) == (4, FINAL_STATE)


def test_leading_byte_order_mark_in_id_is_preserved(spark, tmp_path, out):
    input_dir = write_file(tmp_path / "edges", "edges.tsv", ["", "\ufeff1\t\ufeff2"])
    result = state_files.two_phase_search(spark, input_dir, "\ufeff1", out)
    assert collect_by_id(result.state.select("id", "dist")) == {
        "\ufeff1": 0,
        "\ufeff2": 1,
    }


def test_search_converges_in_two_rounds_when_nothing_is_reachable(spark, clean, out):
    result = state_files.two_phase_search(spark, clean, "4", out)
    assert result.last_round == 2
    assert collect_by_id(result.state.select("id", "color")) == dict.fromkeys(
        "1237", "WHITE"
    )


def test_two_phase_search_fails_on_missing_input(spark, tmp_path, out):
    with pytest.raises(AnalysisException):
        state_files.two_phase_search(spark, str(tmp_path / "missing"), "1", out)


def test_cli_runs_init_and_fixpoint_phases(spark, clean, tmp_path, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    initial_state_dir = str(tmp_path / "initial")
    cli.main(["init", clean, "1", initial_state_dir, "--strict"])
    cli.main(["fixpoint", initial_state_dir, out])
    assert read_sorted_lines(f"{out}/round-00004") == FINAL_STATE
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(["search", clean, "1", out])


def test_preview_writes_full_state_to_output_dir(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = write_file(
        tmp_path / "edges", "star.txt", [f"0;{n}" for n in range(1, 30)]
    )
    cli.main(
        [
            "preview",
            input_dir,
            "0",
            ";",
            str(tmp_path / "rejected"),
            "--output-dir",
            out,
        ]
    )
    assert read_sorted_lines(out)[1:] == sorted(f"{n}\t1|GRIS|" for n in range(1, 30))
