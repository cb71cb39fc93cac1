"""Web archive (WARC, ISO 28500) support: a deduplicating writer and a splittable reader."""

from hopgraph.llm.warc.reader import read_warc, resolve_revisits
from hopgraph.llm.warc.writer import page_id_of, write_warc

__all__ = ["page_id_of", "read_warc", "resolve_revisits", "write_warc"]
