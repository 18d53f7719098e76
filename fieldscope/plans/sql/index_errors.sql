SELECT model, kind, image_key, src_idx, idx FROM indexed
