"""Corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless its docstring says otherwise:

- null text is treated as empty, and texts are never truncated;
- rows with the same id and text are treated as one document and all receive the same result;
- rows that share only an id, or have a null id, are distinct documents, and null ids sort last;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces empty output.
"""
