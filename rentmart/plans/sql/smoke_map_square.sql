SELECT id, (id::HUGEINT * id)::DECIMAL(38, 0) AS squared FROM receipts
