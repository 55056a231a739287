"""Fault injection that simulates a node failure at a specific commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from stewardry.sources.files import HadoopFileSystem


@contextmanager
def stopping_at(table: str, version: int) -> Iterator[None]:
    """Inject a failure between writing and committing the given table version, and assert that the block raises."""
    original_publish = HadoopFileSystem.publish_text

    def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if path.endswith(f"{table}/_history/{version:012d}.json"):
            raise OSError("stopped by the test")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        yield
