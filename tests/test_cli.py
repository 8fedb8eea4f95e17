import pytest

from tallycast.cli import main
from tests.drop_folder import FILES, EXPECTED_LOADED_ROWS, write_files
from tests.support import read_result, collect_sorted_rows


def test_classify_a_csv_file_and_score_another(spark, tmp_path, folder, capsys):
    train_path = tmp_path / "known.csv"
    score_path = tmp_path / "new.csv"
    rows = [
        f"{age},{'ab'[age % 2]},{'yes' if age > 40 else 'no'}" for age in range(20, 60)
    ]
    train_path.write_text("\n".join(["Age (yrs.),fold,Buys.", *rows]))
    score_path.write_text("fold,Age (yrs.)\nc,21\na,70")

    main(
        [
            "classify",
            f"--input={train_path}",
            f"--output={folder.path}",
            "--target=Buys.",
            "--no-tuning",
        ]
    )
    assert "test_accuracy" in capsys.readouterr().out
    assert read_result(folder, "nodes").feature.dropna().tolist() == ["Age (yrs.)"]

    main(
        [
            "score",
            f"--input={score_path}",
            f"--output={folder.path}",
            f"--model={folder.path}/model",
        ]
    )
    assert collect_sorted_rows(
        folder.read_table("predictions").select("fold", "predicted")
    ) == [
        ("a", "yes"),
        ("c", "no"),
    ]


def test_ingest_and_watch_a_drop_folder(spark, tmp_path, folder, capsys):
    input_dir = write_files(tmp_path / "inbox", FILES)
    main(["ingest", "--input", input_dir, "--output", folder.path])
    assert collect_sorted_rows(folder.read_table("invoices")) == EXPECTED_LOADED_ROWS
    ingest_output = capsys.readouterr().out
    main(
        ["watch", "files", "--input", input_dir, "--output", folder.path_of("watched")]
    )
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(
        ingest_output.splitlines()
    )


def test_invalid_input_exits_with_error_message(spark, small_dir, folder, capsys):
    input_path = f"{small_dir}/houses.parquet"
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "regress",
                "--input",
                input_path,
                "--output",
                folder.path,
                "--target",
                "rent",
            ]
        )
    assert "Missing required columns ['rent']" in capsys.readouterr().err
