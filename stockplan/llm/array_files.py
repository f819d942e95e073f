"""A binary file format for named arrays that supports zero-copy, memory-mapped reads.

A file contains ``MAGIC``, the header size as an 8-byte little-endian integer, a JSON header listing each array's
name, NumPy dtype and shape, and then the arrays in that order. Every section is padded to a multiple of 8 bytes.

Each file gets a unique name, which the task returns in its result, so output from failed or duplicate task
attempts is never read.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from stockplan.task_files import resolve_filesystem

MAGIC = b"ARRAYS01"


def write_arrays(dir_uri: str, prefix: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write the arrays to a new file under ``dir_uri`` and return the file name."""
    filesystem, dir_path = resolve_filesystem(dir_uri)
    file_name = f"{prefix}-{uuid.uuid4().hex}.bin"
    header = json.dumps(
        [[key, array.dtype.str, array.shape] for key, array in arrays.items()]
    ).encode()
    filesystem.create_dir(dir_path)
    with filesystem.open_output_stream(f"{dir_path}/{file_name}") as stream:
        for part in (
            MAGIC + len(header).to_bytes(8, "little") + header,
            *map(np.ascontiguousarray, arrays.values()),
        ):
            stream.write(bytes(-stream.write(part) % 8))
    return file_name


def read_arrays(dir_uri: str, file_name: str) -> dict[str, np.ndarray]:
    """Load a file as read-only arrays. Locally mounted files are memory-mapped; remote files are downloaded."""
    filesystem, dir_path = resolve_filesystem(dir_uri)
    opener = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    with opener(f"{dir_path}/{file_name}") as file:
        buffer = file.read_buffer()
    if buffer[:8].to_pybytes() != MAGIC:
        raise ValueError(f"{file_name} is not a file of arrays")
    offset = 16 + int.from_bytes(buffer[8:16].to_pybytes(), "little")
    arrays = {}
    for key, dtype, shape in json.loads(buffer[16:offset].to_pybytes()):
        offset += -offset % 8
        arrays[key] = np.frombuffer(buffer, dtype, math.prod(shape), offset).reshape(
            shape
        )
        offset += arrays[key].nbytes
    return arrays
