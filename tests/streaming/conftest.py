import pytest

from tests.streaming.inbox import FileStreamSource


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "inbox", "key string, n bigint")
