import os
from pathlib import Path

import pytest
import sentencepiece


@pytest.fixture(scope="session")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


@pytest.fixture(scope="session")
def processor(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))
