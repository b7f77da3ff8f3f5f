-- same as: build_memory_records
