"""Extract the main text of web pages with a recurrent block labeller.

A page is parsed into a sequence of leaf text blocks (:mod:`.blocks`). Each block is encoded as a feature
vector of its tag path and hashed words (:mod:`.features`), and a bidirectional LSTM (:mod:`.labeller`)
classifies it as content or boilerplate using the whole page as context, as in Leonhardt, Anand and Khosla,
"Boilerplate removal using a neural sequence labeling model", 2020. Training needs no hand-labelled pages
(:mod:`.training`).
"""

from courtline.llm.html_extraction.job import extract_main_text, train_block_labeller

__all__ = ["extract_main_text", "train_block_labeller"]
