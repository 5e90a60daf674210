SELECT id, tenantid AS tenant_id, documentdata AS document_data, filename, filetype
FROM current_tenancy_documents
