import sentencepiece

import corpus_pipeline
from carta.llm import jobs

ENGLISH = "the river runs through the old town and the people walk along the water with their children"


def test_each_stage_takes_effect(spark, documents, prose, tokenizers, scratch):
    passage, copied = prose(40), prose(80)
    rows = [
        (1, f"{prose(60)} write to some.one@example.org"),  # a made-up address
        (2, copied), (3, copied + " end"),
        (4, f"{prose(30)} {passage}"),
        (5, None), (6, "12 34 56"), (7, prose(100)),
    ]
    documents(rows).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [1, 2, 7]
    assert found[1].text.endswith("write to <email>") and found[2].text == copied
    library = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    assert all(r.token_ids == library.encode(r.text) for r in found.values())


def test_one_row_of_repeated_documents_stays(spark, documents, prose, scratch):
    twice, near, nameless, alone = prose(60), prose(80), prose(70), prose(50)
    docs = documents([(None, near), (5, near + " end"), (4, near), (1, twice), (1, twice), (None, nameless), (None, nameless), (None, alone)])
    kept = corpus_pipeline.one_of_each(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(4, near), (1, twice), (0, nameless), (0, alone)])


def test_benchmark_text_goes_whatever_the_id(spark, documents, prose, scratch):
    passage, clean = prose(40), prose(60)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents([(None, f"{prose(30)} {passage}"), (None, clean), (1, passage), (1, clean)])
    kept = corpus_pipeline.clean_of_benchmarks(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, clean), (1, clean)]


def test_jobs_accept_tables_with_odd_rows(spark, data_dir):
    root = str(data_dir / "odd")
    documents = jobs.table(spark, root, "documents")
    for job in (jobs.document_languages, jobs.piece_round_trip, jobs.quality_verdicts, jobs.token_file_digests, jobs.duplicate_classes, jobs.repeated_passages_removed, jobs.personal_data_spans):
        assert job(spark, root).count() == documents.count(), job.__name__
    for job in (jobs.license_mentions, jobs.benchmark_overlap):
        assert job(spark, root).count() == documents.select("doc_id").distinct().count(), job.__name__
    assert jobs.url_verdicts(spark, root).count() == jobs.table(spark, root, "pages").count()
    assert corpus_pipeline.run(spark, root).columns == [*documents.columns, "token_ids"]
