"""Test that each corpus pipeline stage correctly transforms the previous stage's output."""

import corpus_pipeline
from coldslate.llm.bpe import Tokenizer, read_ranks
from coldslate.runtime import write_scratch_table
from tests.llm.support import (
    DOCUMENTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.llm.test_quality import junk
from tests.support.compare import make_dataframe, rows


def test_stages_remove_injected_defects_and_preserve_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_prose(150, doc_id) for doc_id in range(200)} | {
        200: generate_prose(30_000, 200)
    }
    low_quality = {300 + i: junk(i) for i in range(30)} | {340: None, 341: ""}
    duplicates = {400: clean[1], 401: clean[2] + " One more sentence."}
    unique_text = generate_prose(200, 500)
    repeated_text = clean[3][100:500]
    texts = [
        *(clean | low_quality | duplicates).items(),
        (500, f"{unique_text}|{repeated_text}"),
        (4, clean[4]),
    ]
    values = [
        (
            doc_id,
            text,
            ["en", "de", None][n % 3],
            "books" if n % 5 == 0 else "web",
            None,
        )
        for n, (doc_id, text) in enumerate([*texts, (None, generate_prose(50, 501))])
    ]
    docs = with_clashing_columns(make_dataframe(spark, values, DOCUMENTS))

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].columns == docs.columns
        results.append(
            write_scratch_table(stage(spark, results[-1], str(tmp_path)), name)
        )
    filtered, deduped, span_deduped, mixed, _ = (
        dict(rows(df, "doc_id", "text")) for df in results[1:]
    )
    assert set(filtered) == {*clean, *duplicates, 500, None}
    assert set(deduped) == {*clean, 500, None} and results[2].count() == len(deduped)
    assert span_deduped == deduped | {500: f"{unique_text}|"}
    assert (
        50 < len(mixed) < len(span_deduped) - 20
        and mixed.items() <= span_deduped.items()
    )
    decoded_df = Tokenizer(spark, read_ranks()).decode(results[-1])
    expected = [(doc_id, text.encode(), len(text)) for doc_id, text in mixed.items()]
    assert rows(decoded_df, "doc_id", "decoded", "n_chars") == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[-2:] == ["token_ids", "n_tokens"] and result.isEmpty()
