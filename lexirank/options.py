"""Analysis and weighting switches.

Defaults reproduce the established behaviour of the index; every switch
selects the conventional alternative. The options are stored with a published
index so that queries are analyzed exactly as its documents were.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace


@dataclass(frozen=True)
class IndexOptions:
    # Stop entries are compared untrimmed and case-sensitively, before
    # lowercasing. trim_stops=True trims space, tab and carriage return from
    # entries and compares lowercase forms.
    trim_stops: bool = False
    # "split": punctuation separates tokens; "joined": punctuation is deleted.
    tokenizer: str = "split"
    # "truncate": idf = log(N div df); "exact": log(N / df).
    idf_division: str = "truncate"
    # Logarithm base of idf; cosine scores do not depend on it.
    log_base: float = 2.0
    # "truncate": query tf = qcnt div max qcnt; "exact": qcnt / max qcnt.
    query_tf: str = "truncate"
    # Remove stop words from queries (False gives every query token a term).
    query_stopwords: bool = True
    # Restrict documents to their TITLE and TEXT sections.
    tagged: bool = True

    def with_(self, **changes) -> "IndexOptions":
        return replace(self, **changes)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "IndexOptions":
        return cls(**json.loads(text))

    def __post_init__(self):
        if self.tokenizer not in ("split", "joined"):
            raise ValueError(f"tokenizer must be 'split' or 'joined', not {self.tokenizer!r}")
        if self.idf_division not in ("truncate", "exact"):
            raise ValueError(f"idf_division must be 'truncate' or 'exact', not {self.idf_division!r}")
        if self.query_tf not in ("truncate", "exact"):
            raise ValueError(f"query_tf must be 'truncate' or 'exact', not {self.query_tf!r}")
        if not (self.log_base > 0 and self.log_base != 1):
            raise ValueError("log_base must be positive and not 1")


DEFAULT = IndexOptions()
NATURAL_LOG = math.e
