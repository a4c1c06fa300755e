"""Shared fixtures for the text operator tests."""

import pytest

from hailstone.llm.jobs import get_training_vocabulary
from hailstone.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return get_training_vocabulary()
