"""Operators for preparing language-model training text: near-duplicate and repeated-passage
removal, benchmark decontamination, toxicity and language classifiers, secret scanning, source
mixing, chat formatting, token alignment, sharding and ranked search.

Every operator takes and returns DataFrames; the function named last in each module applies it
to the stored tables of a folder.
"""
