SELECT
  id,
  apartmentid AS apartment_id,
  tenancyfrom AS tenancy_from,
  tenancyto AS tenancy_to,
  sha256('test-salt' || nullif(lower(trim(phonenumber, ' ')), '')) AS phone_hash,
  sha256('test-salt' || nullif(lower(trim(emailaddress, ' ')), '')) AS email_hash,
  sha256('test-salt' || nullif(lower(trim(identificationnumber, ' ')), '')) AS id_number_hash,
  sha256('test-salt' || nullif(lower(trim(nextofkinphone, ' ')), '')) AS kin_phone_hash,
  sha256('test-salt' || nullif(lower(trim(nextofkinemail, ' ')), '')) AS kin_email_hash
FROM current_tenants
