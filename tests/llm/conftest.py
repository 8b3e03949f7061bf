import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder


@pytest.fixture(scope="session")
def data_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
