"""The catalog import, and the folder that stored tables go to."""
from decklens.session import dataset_store


def test_a_uri_has_one_store_from_any_working_directory(spark, tmp_path, monkeypatch):
    def stores():
        return [dataset_store(spark, f) for f in ("s3a://bucket/tables", "file:///data/tables/", "tables")]
    monkeypatch.chdir(tmp_path)
    here = stores()
    monkeypatch.chdir("/")
    assert [a == b for a, b in zip(here, stores())] == [True, True, False]
