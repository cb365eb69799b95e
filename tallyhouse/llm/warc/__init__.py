"""Read and write WACZ packages (web archives in ZIP files) without extracting them."""

from tallyhouse.llm.warc.reading import find_packages, locate_records, read_records
from tallyhouse.llm.warc.writing import write_packages

__all__ = ["find_packages", "locate_records", "read_records", "write_packages"]
