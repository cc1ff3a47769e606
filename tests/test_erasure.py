"""Tests for erasing the PII of closed accounts. The usernames are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallylake.plans.erasure import ErasureIncomplete, PersonalStores
from tallylake.sources.files import Folder
from tallylake.streaming.payload import accepted_events
from tests.samples import (
    create_source_df,
    make_message,
    make_messages_df,
    payment,
    make_user,
    make_users_df,
)

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)


def make_populated_stores(spark, location: str) -> PersonalStores:
    snapshots = [
        make_user("gone", run_date=MONDAY),
        make_user(run_date=MONDAY),
        make_user(run_date=TUESDAY),
    ]
    messages = [
        make_message(
            offset, payment(f"t{offset}", user_id=user_id, username=f"name-{user_id}")
        )
        for offset, user_id in enumerate(["gone", "u1", None])
    ]
    stores = PersonalStores(spark, location)
    stores.fill(
        create_source_df(spark, "user_snapshots", snapshots),
        accepted_events(make_messages_df(spark, *messages)),
    )
    return stores


def read_stored_usernames(location: str) -> set[str | None]:
    files = Path(location).rglob("*.parquet")
    return {
        name
        for path in files
        for name in pq.ParquetFile(path).read()["username"].to_pylist()
    }


def test_erasure_removes_pii_from_all_files_and_is_idempotent(spark, location):
    stores = make_populated_stores(spark, location)
    active_users_df = make_users_df(spark, make_user())
    assert stores.erase_closed_accounts(active_users_df) == 2 + 3
    assert read_stored_usernames(location) == {None, "name-u1", "name-None"}
    assert stores.erase_closed_accounts(active_users_df) == 0


def test_erasure_interrupted_between_renames_loses_no_rows(
    spark, location, monkeypatch
):
    def move_and_crash(folder: Folder, target: str) -> None:
        original_move(folder, target)
        raise OSError("crash for the test")

    stores = make_populated_stores(spark, location)
    active_users_df = make_users_df(spark, make_user())
    original_move = Folder.move_to
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "move_to", move_and_crash)
        stores.erase_closed_accounts(active_users_df)
    PersonalStores(spark, location).erase_closed_accounts(active_users_df)
    assert "name-gone" not in read_stored_usernames(location)
    assert sum(row.row_count for row in stores.report(active_users_df).collect()) == 6


def test_erasure_reports_earlier_run_folders_until_deleted(
    spark, location, as_earlier_run
):
    with as_earlier_run():
        make_populated_stores(spark, location)
    stores = PersonalStores(spark, location)
    active_users_df = make_users_df(spark, make_user())
    for _ in range(2):
        with pytest.raises(ErasureIncomplete) as exc_info:
            stores.erase_closed_accounts(active_users_df)
    for folder in exc_info.value.folders:
        Folder(spark, folder).delete()
    assert stores.erase_closed_accounts(active_users_df) == 0
    assert "name-gone" not in read_stored_usernames(location)
