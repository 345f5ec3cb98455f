"""Test the CLI for the corpus operators, including model persistence between commands."""

import os

import pytest

from clickloom.llm import cli, quality


@pytest.fixture(scope="module")
def sample(data_root):
    return {
        name: str(data_root / f"sf0.001/{name}.parquet")
        for name in ("documents", "labels")
    }


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: clickloom.llm {command}" in capsys.readouterr().out


def test_saved_model_reproduces_scores_and_is_rejected_by_other_classifier(
    spark, sample, tmp_path
):
    docs_arg = f"--docs {sample['documents']}"
    cli.main(
        f"train-quality {docs_arg} --labels {sample['labels']} --save {tmp_path}/model".split()
    )
    cli.main(
        f"score-quality {docs_arg} --model {tmp_path}/model --save {tmp_path}/scored".split()
    )
    docs_df, labels_df = map(spark.read.parquet, sample.values())
    expected_df = quality.score_quality(
        docs_df, quality.train_quality_model(docs_df, labels_df)
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/scored").collect()) == sorted(
        expected_df.collect()
    )
    with pytest.raises(ValueError, match="no weights"):
        cli.main(f"score-toxicity {docs_arg} --model {tmp_path}/model".split())


def test_saved_token_ids_decode_to_original_text(spark, sample, tmp_path):
    vocabulary_arg = f"--vocabulary {os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    cli.main(
        f"encode --docs {sample['documents']} {vocabulary_arg} --save {tmp_path}/ids".split()
    )
    cli.main(
        f"decode --rows {tmp_path}/ids {vocabulary_arg} --save {tmp_path}/texts".split()
    )
    assert {
        row.text == row.decoded_text
        for row in spark.read.parquet(f"{tmp_path}/texts").collect()
    } == {True}
