"""Operations for preparing language-model training data: token counts, shards,
quality and language models, exact vector search, chat formatting, sequence
packing, benchmark decontamination, near-duplicate joins and URL rules."""
