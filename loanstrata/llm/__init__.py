"""Text corpus preprocessing for language model training.

| Step | Module |
| --- | --- |
| Main content extraction from web pages | `html_text` |
| Rule-based and model-based quality filtering | `line_rules`, `quality_model` |
| License detection and secret scanning | `licenses`, `secrets` |
| Near-duplicate and repeated passage detection | `near_duplicates`, `repeats` |
| Nearest-neighbor search over embeddings | `top_k` |
| Weighted source mixing | `mixing` |
| Tokenization | `sentence_pieces` |

All operators follow these conventions. Null text is treated as an empty string. Added columns overwrite input
columns of the same name; other columns are unchanged. Empty input yields an empty result with the same schema.
Intermediate results are written to `spark.checkpoint.dir`, so losing an executor only reruns its in-flight tasks.
"""
