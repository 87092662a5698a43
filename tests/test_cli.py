"""End-to-end tests of the report jobs, from CLI arguments to printed output."""

import pytest

from outskirts.cli import main
from tests.odd_tables import SAMPLE_POSITIONS

EXPECTED_EXACT_LINES = [
    "Number of outliers = 4",
    "Point: (8.0, -8.0)",
    "Point: (-5.0, 5.0)",
]
EXPECTED_GRID_LINES = [
    "Number of sure outliers = 4",
    "Number of uncertain points = 1",
    "Cell: (2, 0) Size = 1",
    "Cell: (5, 0) Size = 1",
]


@pytest.fixture
def village(tmp_path):
    path = tmp_path / "village.txt"
    path.write_text("".join(f"{x},{y}\n" for x, y in SAMPLE_POSITIONS))
    return path


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments, status=0):
        assert main(list(map(str, arguments))) == status
        return capsys.readouterr().out.splitlines()

    return run_cli


@pytest.mark.parametrize("partitions", [1, 5])
def test_full_report_is_independent_of_partition_count(run, village, partitions):
    assert run("report", village, 1, 3, 2, partitions) == [
        "Number of points = 9",
        *EXPECTED_EXACT_LINES,
        *EXPECTED_GRID_LINES,
    ]


def test_report_skips_exact_outliers_at_exact_limit(run, village):
    skip_message = "Exact outliers are left out: the file has too many points"
    assert run("report", village, 1, 3, 2, 2, "--exact-limit", 9) == [
        "Number of points = 9",
        skip_message,
        *EXPECTED_GRID_LINES,
    ]


def test_grid_report_uses_defaults_and_truncate_rule(run, village):
    assert run("grid", 3, village) == [*EXPECTED_GRID_LINES, "Cell: (22, -22) Size = 1"]


def test_exact_report_lists_ties_in_file_order(run, village):
    assert run("exact", village, 1, 3, 2) == [
        "Number of points = 9",
        *EXPECTED_EXACT_LINES[:2],
        "Point: (1.9, 0.1)",
    ]


def test_empty_file_reports_zero_totals(run, tmp_path):
    (tmp_path / "empty.txt").touch()
    assert [
        line[-3:] for line in run("report", tmp_path / "empty.txt", 1, 3, 5, 2)
    ] == ["= 0"] * 4


def test_malformed_line_fails_only_its_own_file(run, tmp_path):
    for file_id, text in enumerate(["1,2\n", "x,y\n1,2\n"]):
        (tmp_path / f"file_id={file_id}").mkdir()
        (tmp_path / f"file_id={file_id}" / "points.txt").write_text(text)
    assert run("exact", tmp_path, status=1) == [
        "File 0",
        "Number of points = 1",
        "Number of outliers = 1",
        "Point: (1.0, 2.0)",
        "File 1",
        "Number of bad lines = 1",
    ]


@pytest.mark.parametrize("partitions, strategy", [(1, "direct"), (3, "group_salt")])
def test_word_report_writes_to_output_directory(run, tmp_path, partitions, strategy):
    (tmp_path / "documents.txt").write_text("to be or\n\nnot to be\n")
    options = "--strategy", strategy, "--output", tmp_path / "out"
    assert run("words", partitions, tmp_path / "documents.txt", *options) == []
    assert "".join(
        part.read_text() for part in sorted(tmp_path.glob("out/part-*"))
    ).splitlines() == [
        "Number of documents = 3",
        "Number of distinct words in the documents = 5",
        "Average word length = 1.8",
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        "report {} 1 3 5",
        "report {} 0 3 5 2",
        "report {} nan 3 5 2",
        "report {} 1 3.5 5 2",
        "report {} 1 3 -1 2",
        "report {} 1 3 5 0",
        "report {}.absent 1 3 5 2",
        "grid five {}",
        "exact {}.absent",
        "words 0 {}",
        "words 2 {}.absent",
    ],
)
def test_rejects_invalid_arguments_and_missing_paths(run, village, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments.format(village).split())
    assert exc_info.value.code == 2


@pytest.mark.parametrize("name", ["_pts.txt", ".pts.txt"])
@pytest.mark.parametrize(
    "arguments", ["report {} 1 3 5 2", "grid 5 {}", "exact {}", "words 2 {}"]
)
def test_rejects_hidden_file_instead_of_reading_it_as_empty(
    run, tmp_path, capsys, arguments, name
):
    (tmp_path / name).write_text("1,2\n3,4\n")
    for path in (tmp_path / name, tmp_path, tmp_path / "*pts.txt"):
        with pytest.raises(SystemExit) as exc_info:
            run(*arguments.format(path).split())
        assert exc_info.value.code == 2 and "rename the file" in capsys.readouterr().err


def test_rejects_directory_with_files_only_in_non_partition_subdirectories(
    run, tmp_path
):
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "pts.txt").write_text("1,2\n")
    with pytest.raises(SystemExit):
        run("exact", tmp_path)
