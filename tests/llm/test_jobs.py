import pytest

from tidewater.llm import bpe, exact_search, forest_search, language, near_duplicates, packing, repeated_lines, resampling, secret_scan, sharding, toxicity, warc, whitening
from tidewater.session import read_table

JOBS = {
    warc.page_archive: "pages",
    exact_search.embedding_products: None,
    bpe.document_tokens: "documents",
    repeated_lines.document_passages: "documents",
    sharding.document_shards: "documents",
    toxicity.document_toxicity: "documents",
    forest_search.embedding_neighbours: None,
    packing.packed_documents: None,
    language.document_languages: "documents",
    near_duplicates.document_near_duplicates: "documents",
    whitening.whitened_embeddings: None,
    resampling.resampled_documents: "documents",
    secret_scan.document_secrets: "documents",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_whole_tables_with_odd_rows_and_empty_tables(spark, odd_folder, scratch, job):
    rows = job(spark, odd_folder).count()
    assert rows == read_table(spark, odd_folder, JOBS[job]).count() if JOBS[job] else rows > 0
    for table in ("documents", "labels", "pages", "embeddings", "benchmark"):
        read_table(spark, odd_folder, table).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert job(spark, scratch).collect() == []
