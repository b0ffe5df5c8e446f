"""Fixtures for the sample document directory and the production vocabulary's token ranks."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pytest

from recohort.llm.queries import RANKS_FILE


def _folder(env_var: str) -> Path:
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(_folder("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    lines = (_folder("TOKENIZER_DIR") / RANKS_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
