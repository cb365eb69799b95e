"""Access the cluster's shared storage from within a task, where no JVM gateway is available."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def open_random_access(uri: str) -> pa.NativeFile:
    """Open ``uri`` for random access, so that ``read_at`` fetches only the requested bytes."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write flat ``arrays`` as one uncompressed Arrow row to allow zero-copy memory mapping."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    with new_file(uri) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load saved arrays, memory-mapping locally mounted files and downloading remote ones."""
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to ``uri`` via a temporary file, so a failed task never leaves partial output there."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, path)
