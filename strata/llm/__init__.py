"""Preparation of training text: duplicate removal, language and quality filters, extraction,
decontamination, source mixing and token packing, each as a DataFrame operator."""
