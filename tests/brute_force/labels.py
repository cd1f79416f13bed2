"""Reference implementation of label key formatting and parsing."""

import json
import re


def format_label_key(labels):
    escapes = {ord("\\"): "\\\\", ord('"'): '\\"', ord("\n"): "\\n"}
    non_empty_labels = sorted(
        (name, value) for name, value in (labels or {}).items() if value
    )
    return ",".join(
        f'{name}="{value.translate(escapes)}"' for name, value in non_empty_labels
    )


def parse_label_key(key):
    pairs = re.findall(r'(\w+)=("(?:[^"\\]|\\.)*")', key)
    return {name: json.loads(quoted, strict=False) for name, quoted in pairs}
