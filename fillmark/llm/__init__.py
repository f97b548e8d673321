"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames:

* :mod:`quality` - rule checks and a likelihood-ratio filter against trusted text
* :mod:`toxicity` - a recurrent classifier over all windows of a text
* :mod:`simhash` - groups of near-copies by fingerprint distance
* :mod:`decontaminate` - benchmark passages quoted in documents, typing errors included
* :mod:`bpe` - byte-pair encoding and decoding with bounded lookahead
* :mod:`token_files` - flat binary token files with an offset index
* :mod:`token_counts` - token counts kept in a digest-keyed cache
* :mod:`url_lists` - URL filtering by lists that change over time
* :mod:`chat` - cheapest repair of chat role sequences, and rendering
* :mod:`pseudo_likelihood` - document scores from a masked two-sided language model
* :mod:`alignment` - groups and links between the tokens of two tokenizers
* :mod:`sharding` - a corpus shuffled into equal shards
* :mod:`merkle` - one digest for a dataset, and a proof for each of its rows

:mod:`queries` applies them to the tables of a folder. Nothing outside this
package imports it.
"""
