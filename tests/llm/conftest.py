"""Seeded random number generator for the corpus tests."""

import random

import pytest


@pytest.fixture
def chance():
    return random.Random(11)
