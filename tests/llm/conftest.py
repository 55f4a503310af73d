import pytest

from doseline.llm.subwords import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def typical(test_data) -> str:
    return str(test_data / "sf0.01")
