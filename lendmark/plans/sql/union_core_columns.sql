SELECT source, stem, as_of, pulled, row_id, asofdate, program, borrname, borrstate, borrzip,
    grossapproval, approvaldate, firstdisbursementdate, naicscode, naicsdescription, projectstate,
    projectcounty, businesstype, loanstatus, jobssupported
FROM union_loan_programs
