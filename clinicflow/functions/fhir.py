"""FHIR value conventions: references and codeable concepts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.json import json_string, node, text


def reference_id(v: Column, path: str) -> Column:
    """Id cited by a reference: the text after the last ``/`` of ``x.reference``, or of
    ``x`` itself when the reference is a bare string. ``Patient/1/_history/2`` gives
    ``2``; ``urn:uuid:...`` has no ``/`` and is kept whole."""
    ref = F.coalesce(json_string(v, path + ".reference"), json_string(v, path))
    return F.substring_index(ref, "/", -1)


@dataclass(frozen=True)
class Concept:
    """Parts of a CodeableConcept: ``coding[0]`` wins; ``text`` stands in for the
    display only when there is no coding at all."""

    code: Column
    system: Column
    display: Column
    coding_display: Column
    coding_code: Column
    text: Column


def concept(v: Column, path: str) -> Concept:
    """Read the concept at ``path``, or its first item when the field is an array."""
    c = F.coalesce(node(v, path + "[0]"), node(v, path))
    first = node(c, "$.coding[0]")
    has_coding = first.isNotNull()
    concept_text = text(c, "$.text")
    coding_display = text(first, "$.display")
    coding_code = text(first, "$.code")
    return Concept(
        code=coding_code,
        system=text(first, "$.system"),
        display=F.when(has_coding, coding_display).otherwise(concept_text),
        coding_display=coding_display,
        coding_code=coding_code,
        text=concept_text,
    )


def first_present(*cols: Column) -> Column:
    """The first value that is neither NULL nor empty; the last one as it is otherwise."""
    *head, last = cols
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in head], last)
