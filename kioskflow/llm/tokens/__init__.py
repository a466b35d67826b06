"""Token counting, encoding and decoding with pretrained tokenizers."""
