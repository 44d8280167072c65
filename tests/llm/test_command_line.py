from offerlens.llm import jobs
from offerlens.llm.__main__ import main
from offerlens.llm.corpus import read_tokenizer_file
from offerlens.llm.token_counts import token_counter
from offerlens.sources.stages import StageStore


def test_list_shows_only_corpus_jobs(capsys):
    main(["list"])
    job_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"near_copies", "repeat_occurrences", "token_trees"} <= job_names
    assert job_names.isdisjoint({"corpus_table", "model_input"})


def test_run_writes_job_output(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "token_trees",
            "--input",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    actual = (
        StageStore(spark, str(tmp_path))
        .stage("token_trees")
        .read()
        .select("doc_id", "n_tokens")
        .collect()
    )
    count_tokens = token_counter(read_tokenizer_file(jobs.TOKEN_RANKS))
    assert dict(actual) == {
        row.doc_id: count_tokens(row.text)
        for row in jobs.corpus_table(spark, tiny_dir).collect()
    }
