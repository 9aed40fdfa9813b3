"""Test multi-partition commits and concurrent or failed writers."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from airledger.runtime import create_small_df
from airledger.schemas import INT, build_schema
from airledger.storage.twins import ConcurrentWriteError, load_latest_manifest, publish
from tests.made_up import collect_tuples
from tests.sessions import create_session

ROW_SCHEMA = build_schema(year=INT, n=INT)
OLD, NEW = "counts/year=2022", "counts/year=2023"


def write_counts(transaction, spark, *rows):
    return transaction.write_partitions(
        "counts", create_small_df(spark, rows, ROW_SCHEMA)
    )


def put(snapshot, *rows):
    """Overwrite the year partitions covered by the rows and return the committed version."""
    partitions = {f"counts/year={year}": {} for year, _ in rows}
    with snapshot.replacing(partitions) as transaction:
        write_counts(transaction, snapshot.spark, *rows)
        transaction.commit(partitions)
    return transaction.manifest["version"]


def stored(snapshot):
    return collect_tuples(snapshot.read_parts(snapshot.parts_of("counts"), ROW_SCHEMA))


def test_exactly_one_concurrent_writer_publishes_a_version(spark, tmp_path):
    def try_publish(writer_id):
        with suppress(ConcurrentWriteError):
            return publish(spark, str(tmp_path), {"version": 0, "by": writer_id})

    with ThreadPoolExecutor(12) as pool:
        published = list(filter(None, pool.map(try_publish, range(12))))
    assert published == [load_latest_manifest(spark, str(tmp_path))]
    assert [path.name for path in (tmp_path / "commits").iterdir()] == [
        "000000000001.json"
    ]


def test_stale_manifest_is_rejected_on_hadoop_file_system(spark, tmp_path):
    session = create_session(
        spark, {"fs.viewfs.mounttable.test.link./in": tmp_path.as_uri()}
    )
    root = "viewfs://test/in"
    stale_manifest = load_latest_manifest(session, root)
    publish(session, root, stale_manifest | {"years": [2022]})
    with pytest.raises(ConcurrentWriteError):
        publish(session, root, stale_manifest | {"years": [2023]})
    assert load_latest_manifest(session, root) == {"version": 1, "years": [2022]}
