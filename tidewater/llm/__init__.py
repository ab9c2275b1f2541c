"""Preparing text for language-model training: language identification,
near-duplicate and repeated-passage removal, benchmark decontamination,
personal data, token counts and encoding, link-based URL filters and nearest
neighbours of binary codes."""
