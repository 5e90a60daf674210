SELECT
  t.id, firstname AS first_name, othernames AS other_name, gender, phonenumber AS phone_number,
  emailaddress AS email_address, identificationtypeid AS identification_type_id,
  identificationnumber AS identification_number, employer, jobdescription AS job_description,
  nextofkinname AS next_of_kin_name, nextofkinphone AS next_of_kin_phone,
  nextofkinemail AS next_of_kin_email, apartmentid AS apartment_id, tenancyfrom AS tenancy_from,
  tenancyto AS tenancy_to, status, tenancyno AS tenancy_no, k.description AS identification_type
FROM current_tenants t
LEFT JOIN current_identification_types k ON k.id = t.identificationtypeid
