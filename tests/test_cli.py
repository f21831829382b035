import pytest

from ridespan import cli
from ridespan.operators.columns import SchemaError
from ridespan.plans.data_folder import trip_paths
from ridespan.sources.tables import StoredTable
from tests.helpers import table

FAST_FIT_ARGS = [
    "--set",
    "iterations=10",
    "--set",
    "depth=2",
    "--set",
    "grow_policy=Depthwise",
]


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = cli.build_parser().parse_args(list(map(str, argv)))
        return args.job(spark, args).collect()

    return run_command


def test_data_preparation_commands(run, tiny_dir, tmp_path):
    files = trip_paths(tiny_dir, "2021-01", "2024-01")
    assert "Airport_fee" in {row.raw_name for row in run("drift", *files)}
    assert "p999" in {row.statistic for row in run("profile", files[0], "--seconds")}
    assert [row[0] for row in run("load", files[1], "--table", tmp_path / "t")] == [
        "2024-01"
    ]
    assert len(run("prepare", *files, "--output", tmp_path / "set")) == 2
    assert [row[0] for row in run("trim", files[0], "--output", tmp_path / "kept")] == [
        "2021-01"
    ]


@pytest.mark.parametrize("label", [[], ["--seconds"]], ids=["minutes", "seconds"])
def test_training_and_prediction_commands(spark, run, tiny_dir, tmp_path, label):
    old_path, new_path = trip_paths(tiny_dir, "2024-01", "2025-01")
    model_args = ["--model", tmp_path / "model"]
    registry_args = ["--registry", tmp_path / "r", "--name", "m"]
    options = [
        *model_args,
        "--report",
        tmp_path,
        "--exclude",
        "tip_amount",
        *label,
        *FAST_FIT_ARGS,
    ]
    (report,) = run("train", old_path, *options)
    bins = StoredTable(spark, tmp_path / "distributions").read_newest().toPandas()
    assert (len(bins), bins.n_actual.sum(), bins.n_predicted.sum()) == (
        50,
        *[report.n_val] * 2,
    )
    assert StoredTable(spark, tmp_path / "curve").read_newest().count() == 10

    assert (
        run("evaluate", old_path, *model_args)[0].n_scored
        == report.n_rows - report.n_val
    )
    assert run("register", *model_args, *registry_args)[0].model_version == 1
    assert (
        run("evaluate-version", old_path, *registry_args, "--version", 1)[0].n_scored
        == report.n_rows
    )
    n_new = str(spark.read.parquet(new_path).count())
    assert (
        run("predict", new_path, *model_args, "--output", tmp_path / "batch")[
            0
        ].prediction
        == n_new
    )
    assert (
        run("watch", new_path, *model_args, "--output", tmp_path / "stream")[
            0
        ].prediction
        == n_new
    )
    with pytest.raises(FileExistsError):
        run("train", old_path, *options)


def test_same_export_supports_ranges_and_explain(run, tiny_dir, tmp_path):
    old_path, new_path = trip_paths(tiny_dir, "2024-01", "2025-01")
    model_args = "--model", tmp_path / "model"
    (val_coverage,) = run("train-ranges", old_path, *model_args, *FAST_FIT_ARGS)
    assert val_coverage.share_inside == pytest.approx(0.8, abs=0.01)
    (coverage,) = run("ranges", new_path, *model_args, "--output", tmp_path / "ranges")
    assert coverage.source_month == "2025-01" and 0.7 < coverage.share_inside < 0.9
    ranked = run("explain", new_path, *model_args, "--output", tmp_path / "parts")
    assert [row.place for row in ranked] == list(range(1, 15)) and ranked[
        0
    ].mean_absolute > 0


def test_watch_uses_schema_from_layout_option(spark, run, tiny_dir, tmp_path):
    old_path, new_path = trip_paths(tiny_dir, "2021-01", "2025-01")
    for file, layout_args in ((old_path, ["--layout", "older"]), (new_path, [])):
        run_dir = tmp_path / str(len(layout_args))
        run("train", file, "--model", run_dir / "model", *FAST_FIT_ARGS)
        watch_args = ["--model", run_dir / "model", "--output", run_dir / "stream"]
        assert run("watch", file, *watch_args, *layout_args)[0][1] == str(
            spark.read.parquet(file).count()
        )
    assert (
        not spark.read.parquet(f"{run_dir}/stream/table")
        .where("zone_toll_fee > 0")
        .isEmpty()
    )
    with pytest.raises(SchemaError, match="zone_toll_fee"):
        run("watch", old_path, *watch_args, "--layout", "older")


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no finished model export"):
        cli.main(["evaluate", "trips", "--model", str(tmp_path)])
    with pytest.raises(SystemExit):
        cli.main(["train", "trips", "--set", "height=3"])
    assert "'height' is not one of iterations, depth" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["train", "trips", "--set", "depth=4.5"])
    assert "4.5 is no possible depth" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="Path does not exist"):
        cli.main(["profile", str(tmp_path / "absent")])
