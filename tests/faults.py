"""Fault injection for failing a job at publish time."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tablewash.sources.files import Folder


@contextmanager
def stop_at_publication(number: int, published: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th publish and expect the block to raise it.

    The data is already written at that point. The failure occurs just before the publish, or just after if ``published``.
    """
    original_create_text = Folder.create_text
    publish_counter = count(1)

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_fail = next(publish_counter) == number
        if published or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield
