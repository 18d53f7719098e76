"""Readers for the inputs of detection work: tables, COCO documents, label
files, image folders, stored error maps and training logs."""
