import gzip

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.__main__ import main
from tests.building import collect_sorted
from tests.llm.texts import create_documents_df


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    create_documents_df(spark, ["kalo", None, ""]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ["shuffled_shards", str(tmp_path), str(tmp_path / "result")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert collect_sorted(spark.read.parquet(args[-1]), "doc_id", "size") == [
        (0, 5),
        (1, 1),
        (2, 1),
    ]


def test_rewrites_external_archives_and_reports_corruption(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\nkalo\r\n\r\n"
    (tmp_path / "sound crawl.warc.gz").write_bytes(gzip.compress(record * 3))
    # Simulate corruption by truncating the last record.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress((record * 2)[:-6]))
    paths = (str(tmp_path / name) for name in ("*.warc.gz", "new", "list"))
    with pytest.raises(SystemExit, match="1 archives are damaged"):
        main(["seekable_archives", *paths])
    manifest = collect_sorted(
        spark.read.parquet(str(tmp_path / "list")), "records", "error"
    )
    assert manifest == [(1, "the last record is cut off"), (3, None)]
