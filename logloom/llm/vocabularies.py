"""Locate and read tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is read on the driver and shipped with the job, so executors do not need a local copy.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()
